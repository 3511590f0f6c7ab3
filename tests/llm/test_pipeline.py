"""The pipeline's stages on a small made-up data folder, and the jobs' columns against plain Python."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict

import pytest

import corpus_pipeline
from somnia.llm import jobs
from somnia.sources.tables import table_path


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents made up for the test: good and bad ones, copies, a leaked item, a repeated line, odd rows."""
    rng = random.Random(21)
    prose = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(n))
    path = str(tmp_path_factory.mktemp("corpus"))
    item = prose(40)
    texts = {i: prose(80) if i % 3 else " ".join(f"{w}$$$" for w in prose(80).split()) for i in range(300)}
    texts |= {1000: texts[1], 1001: texts[1] + " end", 1002: f"{prose(30)} {item} {prose(30)}"}
    texts |= {i: f"{prose(60)}\nThis line stands in many documents.\n{prose(20)}" for i in range(1010, 1015)}
    texts |= {1020: None, 1021: "", 1022: prose(30_000)}
    rows = [(i, t, "en", None if i % 7 == 0 else "made-up", len(t or ""), "x") for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, _copy_id string").write.parquet(table_path(path, "documents"))
    spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(table_path(path, "labels"))
    spark.createDataFrame([(1, item), (2, prose(40)), (3, None)], "item_id long, text string").write.parquet(table_path(path, "benchmark"))
    return path


def test_every_stage_takes_effect_and_keeps_clean_documents(spark, folder):
    docs = jobs.corpus_table(spark, folder, "documents")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, folder)
        assert name == "packing" or out.columns == docs.columns
        kept[name] = {r["doc_id"]: r["text"] for r in out.collect()}
        assert len(kept[name]) == out.count()
        assert stage(spark, docs.limit(0), folder).count() == 0
    every = {r["doc_id"]: r["text"] for r in docs.collect()}
    good = {i for i in range(300) if i % 3}
    assert len(good - set(kept["quality"])) <= 4 and len(set(kept["quality"]) & (set(range(300)) - good)) <= 4
    assert set(kept["line dedup"]) == set(every)
    assert {i for i, t in kept["line dedup"].items() if t and "This line" in t} == {1014}
    assert set(every) - set(kept["near-duplicates"]) == {1000, 1001, 1021}  # a null text counts as an empty one
    assert set(every) - set(kept["decontamination"]) == {1002}
    assert kept["packing"] == every


def test_stages_work_on_what_the_ones_before_left(spark, folder):
    packed = {r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()}
    assert not packed & {1000, 1001, 1002, 3, 6, 9}
    assert len({i for i in range(300) if i % 3} - packed) <= 4


def test_secret_columns_equal_plain_patterns(spark, small_dir):
    patterns = (
        ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
        ("access", r"AKIA[A-Z0-9]+", 0, 20),
        ("hex", r"[0-9a-f]+", 0, 24),
    )
    texts = {r["doc_id"]: r["text"] or "" for r in jobs.corpus_table(spark, small_dir, "documents").collect()}
    found = {r["doc_id"]: r for r in jobs.document_secrets(spark, small_dir).collect()}
    assert set(found) == set(texts)
    for i, text in texts.items():
        spans = [(m.start(), k, m.end()) for k, (_, p, g, n) in enumerate(patterns) for m in re.finditer(p, text, re.ASCII) if len(m[g]) >= n]
        listed = ",".join(f"{patterns[k][0]}:{a}:{b}" for a, k, b in sorted(spans))
        assert found[i]["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert [found[i][f"n_{name}"] for name, *_ in patterns] == [sum(k == j for _, k, _ in spans) for j in range(3)]


def test_held_out_and_line_columns_equal_plain_python(spark, small_dir):
    texts = {r["doc_id"]: r["text"] or "" for r in jobs.corpus_table(spark, small_dir, "documents").collect()}
    scored = jobs.document_quality(spark, small_dir).collect()
    assert {r["doc_id"]: r["held_out"] for r in scored} == {i: zlib.crc32(str(i).encode()) % 3 == 1 for i in texts}
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in scored)

    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in text.split("\n"):
            holders[key(line)].add(i)
    for r in jobs.repeated_lines(spark, small_dir).collect():
        lines = texts[r["doc_id"]].split("\n")
        left = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == r["doc_id"]]
        assert (r["n_lines"], r["n_dropped"]) == (len(lines), len(lines) - len(left))
        assert r["kept_sha256"] == hashlib.sha256("\n".join(left).encode()).hexdigest()
