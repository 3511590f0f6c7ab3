"""Spelling variants against a comparison of every two words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from somnia.llm.spelling import spelling_variants, word_counts


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def every_variant(texts: list[str | None]) -> set[tuple]:
    found = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate({c: c + 32 for c in range(65, 91)})))
    n = {w: k for w, k in found.items() if len(w) >= 6 and k >= 5}
    near = {w: [v for v in n if one_edit(v, w)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: b if b and n[b] >= 5 * n[w] else None for w, b in best.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {(w, n[w], len(near[w]), form[w], n.get(form[w]), root(w)) for w in n}


def variants(df, **options) -> set[tuple]:
    rows = spelling_variants(df, **options).select("word", "n", "n_near", "form", "form_n", "root").collect()
    assert len(rows) == len({r.word for r in rows})
    return {tuple(r) for r in rows}


@pytest.mark.parametrize("part_words", [2048, 5])
def test_equals_comparison_of_every_two_words(documents, part_words):
    rng = random.Random(4)
    words = []
    for _ in range(400):
        word = "".join(rng.choice("aBé") for _ in range(rng.randrange(5, 11)))
        words += [word] * int(5 * rng.paretovariate(0.7) % 300)
    rng.shuffle(words)
    texts = [" ".join(words[i::40]) for i in range(40)] + [None, "", "12 !"]
    want = every_variant(texts)
    assert any(form for _, _, _, form, _, _ in want)
    assert variants(documents(list(enumerate(texts))), part_words=part_words) == want


def test_short_words_are_left_in_their_text(documents):
    texts = ["a Banana, of the banana-tree: ÉCLAIR éclair", "BANANA1banana banan", "banana", "", None]
    counts = word_counts(documents(list(enumerate(texts))), least_count=1)
    assert {tuple(r) for r in counts.collect()} == {("banana", 5), ("Éclair", 1), ("éclair", 1)}
    plan = counts._jdf.queryExecution().executedPlan().executedPlan()
    while plan.nodeName() != "Generate":
        plan = plan.plan() if "QueryStage" in plan.nodeName() else plan.children().head()
    assert plan.metrics().apply("numOutputRows").value() == 7


def test_forms_lead_to_a_root(documents):
    text = "banana " * 130 + "bananas " * 26 + "bananass " * 5 + "orange " * 5
    found = {w: (form, root) for w, _, _, form, _, root in variants(documents([(1, text), (1, None)]))}
    assert found == {"banana": (None, "banana"), "bananas": ("banana", "banana"), "bananass": ("bananas", "banana"), "orange": (None, "orange")}


def test_long_words_and_empty_tables(documents):
    long = "ab" * 30_000
    assert {(w, near) for w, _, near, *_ in variants(documents([(1, f"{long} {long}x " * 5)]))} == {(long, 1), (long + "x", 1)}
    assert variants(documents([])) == set()
