"""Page text, URL verdicts and vector search on small made-up tables."""

from __future__ import annotations

import random

import numpy as np

from somnia.llm import vector_search
from somnia.llm.main_text import content_blocks, fit_block_classifier, main_text, minimum_cut, page_blocks
from somnia.llm.url_filter import judge_urls, url_host, url_path

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a>b">Menu</a></li></ul></nav><div class="cookie-notice">We use cookies.</div>
<article><h1>{title}</h1><p><b>First   &amp; best<br>line.<p>Second &lt;p&gt;&nbsp;part<!-- no --> here.</p>
<aside>See also</aside><form>Mail <input name=x></form><ul><li>one<li>two</ul>
<section id="comments"><p>Nice post!</p></section></article><footer>&copy; me</footer></body>"""


def test_article_stays_and_the_rest_goes(spark):
    pages = [(i, PAGE.format(title=f"Title {i}")) for i in range(20)]
    odd = [(90, None), (91, ""), (92, "<p"), (93, "<article>" + "<p>long text here." * 20_000), (94, "<div><nav>x</nav></div>")]
    df = spark.createDataFrame([(i, "u", h, "clash") for i, h in pages + odd], "page_id long, url string, html string, text string")
    got = {r.page_id: r.t for r in df.select("page_id", main_text(df["html"], fit_block_classifier(df)).alias("t")).collect()}
    for i, _ in pages:
        assert got[i] == f"Title {i}\nFirst & best line.\nSecond <p> part here.\none\ntwo"
    assert got[90] == got[91] == got[94] == ""
    assert got[93].count("\n") == 19_999
    assert fit_block_classifier(df.limit(0)) is not None


def test_scripts_with_comparisons_and_quotes_hide_no_text():
    html = "<script>if (a<b) run(); // don't</script><article><p>First.</p><p>It's <b>second</b>.</p></article>"
    assert [b.text for b in page_blocks(html)] == ["First.", "It's second."]


def test_missing_end_tags_hide_no_text():
    def texts(html):
        return [b.text for b in page_blocks(html)]

    assert texts("<head><title>x</title><body><article>One.</article>") == ["One."]
    assert texts("<p>One.<svg/><p>Two.<svg width='1' /><p>Three.<svg><svg><text>no</text></svg>no</svg><p>Four.") == ["One.", "Two.", "Three.", "Four."]
    assert texts("<p>One.<svg><p>Two.<svg><text>no</text></svg><p>Three.") == ["One.", "Two.", "Three."]
    assert texts("<p>One.<style>p{}<p>no") == ["One."]
    assert len(texts("<button>b" * 20_000)) == 20_000


def test_classifier_and_neighbours_can_overrule_markup():
    blocks = page_blocks("<div class='layout with-sidebar'><p>Long text.<p>Short.<p>Long text.<p>Menu</div>")
    assert content_blocks(blocks, np.array([0.999, 0.88, 0.999, 0.1])).tolist() == [True, True, True, False]
    inner = page_blocks("<div class='with-sidebar'><p>Links<article><p>Text.<p class=share>Share</article></div>")
    assert [b.zone for b in inner] == [-1, 1, -1]


def test_minimum_cut_is_minimal():
    rng = np.random.default_rng(1)
    for _ in range(30):
        n = 7
        pull = rng.normal(0, 1, n)
        edges = [(i, j, float(rng.random())) for i in range(n) for j in range(i) if rng.random() < 0.4]

        def cost(side, pull=pull, edges=edges):
            return sum(abs(p) for p, s in zip(pull, side, strict=True) if (p > 0) != s) + sum(w for i, j, w in edges if side[i] != side[j])

        best = min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(1 << n))
        assert abs(cost(minimum_cut(pull, edges).tolist()) - best) < 1e-9


def test_hosts_and_paths(spark):
    urls = ["HTTP://WWW.Ex.org/A/b?c#d", "http://ex.org?x=/y", "x://", None, "ex.org/a", "a://b://c/d", "http://É.org#/x"]
    df = spark.createDataFrame([(u,) for u in urls], "url string").repartition(1)
    got = {r.url: (r.h, r.p) for r in df.select("url", url_host(df["url"]).alias("h"), url_path(df["url"]).alias("p")).collect()}
    want = [("www.ex.org", "/A/b"), ("ex.org", ""), ("", ""), ("", ""), ("", ""), ("b:", "//c/d"), ("É.org", "")]
    assert got == dict(zip(urls, want, strict=True))


def test_rules_then_templates(spark):
    rows = [(i, f"http://a.org/spam/{i}") for i in range(40)] + [(100 + i, f"http://a.org/news/{i}.html") for i in range(40)]
    rows += [(200, "http://x.b.org/en/1"), (201, "http://xb.org/en/1"), (202, "http://b.org/x"), (203, None), (204, "http://c.org/" + "a/" * 5000)]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, host string")
    labels = spark.createDataFrame([(i, 1) for i in range(20)] + [(100 + i, 0) for i in range(20)] + [(200, None)], "page_id long, bad int")
    got = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, labels, {"b.org/": "block", "b.org/en/": "allow"}).collect()}
    assert len(got) == len(rows)
    assert all(got[i] == (None, "block") for i in range(40))
    assert all(got[100 + i] == (None, "allow") for i in range(40))
    assert got[200] == ("b.org/en/", "allow") and got[201] == (None, "allow") and got[202] == ("b.org/", "block")
    assert got[203] == got[204] == (None, "allow")
    assert judge_urls(pages.limit(0), labels, {}).collect() == []


def test_deep_branches_are_judged_apart(spark):
    rows = [(i, f"http://a.org/a/b/c/d/{'spam' if i % 2 else 'news'}/x{i}/end") for i in range(80)]
    rows += [(100 + i, "http://b.org" + "/a" * i) for i in range(200)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "page_id long, bad int")
    got = {r.page_id: (r.template, r.verdict) for r in judge_urls(pages, labels, {}).collect()}
    assert all(got[i] == (("/a/b/c/d/spam/*/end", "block") if i % 2 else ("/a/b/c/d/news/*/end", "allow")) for i in range(80))
    assert all(got[100 + i] == ("/a" * i, "allow") for i in range(200))


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 300)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 20)
    monkeypatch.setattr(vector_search, "LEAF", 16)
    rng = random.Random(2)
    vectors = [[rng.choice([-0.5, 0.1, 0.25, 1.0]) for _ in range(4)] for _ in range(900)]
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0]), (902, [float("nan")] * 4), (903, [float("inf")] * 4), (904, []), (905, [1.0])]
    df = spark.createDataFrame([(i, v, 0) for i, v in [*enumerate(vectors), *odd]], "vec_id long, embedding array<double>, score int")
    got = {}
    for r in vector_search.exact_top_k(df.where("vec_id % 10 = 0"), df, 5).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    whole = np.floor(np.array(vectors) * 256).astype(int)
    for q in range(0, 900, 10):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:5]
        assert got.pop(q) == {k + 1: (i, scores[i]) for k, i in enumerate(best)}
    assert not got
    assert vector_search.exact_top_k(df.limit(0), df).collect() == []
