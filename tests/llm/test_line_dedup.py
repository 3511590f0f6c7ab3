"""Line deduplication against a plain Python version."""

from __future__ import annotations

import random
from collections import defaultdict

from somnia.llm.line_dedup import LineRuns, drop_repeated_lines, hashed_lines

UPPER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def key(line):
    return line.strip(" \t\n\x0b\x0c\r").translate(UPPER)


def expected(rows):
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add(i)
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        keep = [x for x in lines if len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        out[i] = (len(lines), len(lines) - len(keep), "\n".join(keep))
    return out


def test_matches_plain_version(documents):
    rng = random.Random(3)
    shared = ["  A Line that many documents share\t", "a line THAT many documents share", "ÉCOLE et une phrase assez longue", "école et une phrase assez longue", "too short", "", " a line that many documents share"]
    rows = [(i, "\n".join(rng.choice([*shared, f"a line that only {i} has, quite long"]) for _ in range(rng.randint(1, 9)))) for i in range(60)]
    rows += [(60, None), (61, ""), (62, "\n\n"), (63, "a line that many documents share\r\n" * 500), (64, "x" * 200_000)]
    rows.append((-1, "\n".join(["a line that many documents share", *(f"line {k} of a long text" for k in range(50_000))])))
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in drop_repeated_lines(documents(rows)).collect()}
    assert got == expected(rows)


def test_empty_table_and_missing_ids(documents):
    assert drop_repeated_lines(documents([])).collect() == []
    line = "a line that several documents share"
    rows = drop_repeated_lines(documents([(None, line), (1, line), (2, line)])).collect()
    assert [r.n_dropped for r in rows] == [0, 0, 0]


def test_runs_are_compacted_by_level(spark, documents):
    runs = LineRuns(spark, fanout=2)
    for i in range(5):
        runs.add(hashed_lines(documents([(i, "one line in every document here")])))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    only = runs.repeated(5).collect()
    assert [(r.documents, r.last) for r in only] == [(5, 4)]
