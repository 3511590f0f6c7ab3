"""Near-duplicate classes against brute force over all pairs."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from somnia.llm.components import connected_components
from somnia.llm.near_duplicates import SAMPLES, WeightedSampler, near_duplicate_classes, keep_one_per_class, similarity, spanning_pairs
from somnia.llm.text import SLICE, hashed_words


def classes(df):
    return {r.doc_id: r.class_id for r in near_duplicate_classes(df).collect()}


def made_up_text(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(4)) for _ in range(n))


def test_exact_and_near_copies_share_a_class(documents):
    rng = random.Random(1)
    base = [made_up_text(rng, 200) for _ in range(30)]
    rows = list(enumerate(base))
    for i in range(10):
        words = base[i].split()
        words[100] = "changed"
        rows += [(100 + i, " ".join(words)), (200 + i, base[i])]
    got = classes(documents(rows))
    assert got == {i: i % 100 for i, _ in rows}
    kept = keep_one_per_class(documents(rows))
    assert sorted(r.doc_id for r in kept.collect()) == list(range(30))
    assert "key" in kept.columns


def test_large_group_of_edited_copies_is_one_class(documents):
    rng = random.Random(4)
    base = made_up_text(rng, 300).split()
    rows = [(0, " ".join(base))]
    for i in range(1, 2001):
        # Five moved words: similarity 0.84 to the first text, 0.73 among the copies.
        words = list(base)
        for at in rng.sample(range(5, 295, 6), 5):
            words[at] = rng.choice(base)
        rows.append((i, " ".join(words)))
    assert set(classes(documents(rows)).values()) == {0}


def test_odd_texts(documents):
    long = "word " * 300_000
    rows = [(1, None), (2, ""), (3, "..."), (4, "..."), (5, "one two"), (6, "One, two!"), (7, "one three"), (8, long), (9, long + "end")]
    assert classes(documents(rows)) == {1: 1, 2: 1, 3: 3, 4: 3, 5: 5, 6: 5, 7: 7, 8: 8, 9: 8}
    assert classes(documents([])) == {}
    assert classes(documents([(None, "x"), (1, "x")])) == {1: 1}


def test_samples_agree_as_often_as_the_similarity():
    rng = np.random.default_rng(0)
    names = np.sort(rng.integers(0, 1 << 63, 3000, dtype=np.uint64))
    sampler = WeightedSampler(samples=2000)
    x, y = (names[:2000], np.full(2000, 2.0, np.float32)), (names[500:], np.linspace(1, 3, 2500).astype(np.float32))
    assert abs(np.mean(sampler(*x) == sampler(*y)) - similarity(x, y)) < 0.04


def test_spanning_tree_links_all_similar_texts():
    codes = np.zeros((6, SAMPLES), np.uint16)
    codes[3:] = 9
    codes[5, :10] = 1
    linked = {tuple(sorted(p)) for p in spanning_pairs(codes)}
    assert len(linked) == 4 and not any(a < 3 <= b for a, b in linked)


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(90, 91), (91, 90), (95, 95)], "a long, b long")
    got = {r.id: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(51)}, 90: 90, 91: 90}


def test_words_hash_alike_wherever_they_stand():
    texts = pa.array(["One two", None, "", "x, two  one", "a " * SLICE])
    found = [list(w[b[i] : b[i + 1]]) for _, w, b in hashed_words(texts) for i in range(len(b) - 1)]
    assert [len(x) for x in found] == [2, 0, 0, 3, SLICE]
    assert found[0] == found[3][:0:-1] and len(set(found[4])) == 1
