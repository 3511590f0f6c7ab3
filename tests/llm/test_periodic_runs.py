"""Periodic runs against a search of every period at every place."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from somnia.llm.periodic_runs import periodic_runs, strongest_run


def every_run(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        i = period
        while i < len(words):
            stop = i
            while stop < len(words) and words[stop] == words[stop - period]:
                stop += 1
            block, length = words[i - period : i], stop - i + period
            smallest = not any(block == block[:d] * (period // d) for d in range(1, period) if period % d == 0)
            if length >= max(6, 4 * period) and smallest:
                found.append((i - period, length, period))
            i = max(stop, i + 1)
    return sorted(found)


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def repetitive_text(rng: random.Random) -> str:
    """Made-up words, mostly in blocks that repeat a few times."""
    words: list[int] = []
    for _ in range(rng.randrange(12)):
        block = [rng.randrange(rng.choice([1, 2, 4])) for _ in range(rng.randrange(1, 14))]
        words += (block * 9)[: rng.randrange(1, 9 * len(block) + 1)]
    return rng.choice([" ", "\n", " \t"]).join(map(str, words))


@pytest.mark.parametrize("tile_words", [16, 40, 1 << 14])
def test_equals_search_of_every_period(documents, tile_words):
    rng = random.Random(5)
    texts = {i: repetitive_text(rng) for i in range(400)}
    found = periodic_runs(documents(list(texts.items())), tile_words).collect()
    assert len(found) == len(texts)
    for row in found:
        words = texts[row.doc_id].split()
        runs = every_run(words)
        assert [tuple(r) for r in row.runs] == runs
        assert row.collapsed == collapsed(words, runs)


def test_odd_rows(documents):
    text = {1: None, 2: "", 3: " \n\t ", 4: "a a a a a", 5: "a a a a a a", 6: " a a a a a a b", 7: "x " * 70_000}
    rows = {r.doc_id: r for r in periodic_runs(documents(list(text.items()))).collect()}
    assert [len(rows[i].runs) for i in text] == [0, 0, 0, 0, 1, 0, 1]
    assert [rows[i].collapsed for i in (1, 2, 3, 5, 7)] == ["", "", "", "a", "x"]
    assert tuple(rows[7].runs[0]) == (0, 70_000, 1)
    assert rows[4].source == "made-up"


def test_empty_table_and_missing_ids(documents):
    assert periodic_runs(documents([])).count() == 0
    found = periodic_runs(documents([(None, "b " * 50), (None, "b " * 50), (3, "b " * 50)]), tile_words=16).collect()
    assert [len(r.runs) for r in found] == [1, 1, 1]


def test_strongest_run_compares_exactly(documents):
    text = "a b a b a b a b c " + "d " * 6 + "e " + "f " * 6
    best = periodic_runs(documents([(1, text), (2, "z")])).select("doc_id", strongest_run(F.col("runs")).alias("best"))
    assert {r.doc_id: r.best and tuple(r.best) for r in best.collect()} == {1: (9, 6, 1), 2: None}
