"""Find benchmark items inside training texts: BM25 retrieval by block-max WAND, then overlap.

The benchmark items form an inverted index; every passage of every training
text is a query against it.  Scores are shares of an item's own BM25 score, so
one threshold fits items of any length.  Retrieved items count as leaked when
the passage overlaps both their question and their answer.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnia.llm.tables import unused_name
from somnia.llm.text import hashed_words, shingle_hashes
from somnia.session import stored

LEAST_SCORE = 0.6
LEAST_OVERLAP = 0.6
OVERLAP_WORDS = 3
K1, B = 1.2, 0.75
# Consecutive items that share one bound per term: small blocks, since invented
# or translated items still share most of their frequent words.
BLOCK_ITEMS = 4
# Items held in one index, and indexes that one pass over the documents searches.
ITEMS_PER_INDEX = 1000
INDEXES_PER_PASS = 8


@dataclass(frozen=True)
class ItemStatistics:
    """What scores and passages depend on: counts over all items, however these are split into indexes."""

    items: int
    mean_length: float
    longest: int
    terms: np.ndarray  # in ascending order
    frequency: np.ndarray  # in how many items each term occurs


class ItemIndex:
    """Inverted index of benchmark items, with each term's largest impact in every block of items."""

    def __init__(self, ids: list[int], questions: list[str | None], answers: list[str | None], every: ItemStatistics | None = None):
        """``every`` describes all items where these are only some of them."""
        sides = []
        for texts in (questions, answers):
            words = [w[b[i] : b[i + 1]] for _, w, b in hashed_words(pa.array(texts, pa.string())) for i in range(len(b) - 1)]
            sides.append(words)
        whole = [np.concatenate(pair) for pair in zip(*sides, strict=True)]
        kept = [i for i, words in enumerate(whole) if len(words)]
        self.ids = np.array([ids[i] for i in kept], np.int64)
        self.sides = [[np.unique(shingle_hashes(side[i], OVERLAP_WORDS)) for i in kept] for side in sides]
        counted = [np.unique(whole[i], return_counts=True) for i in kept]
        terms = np.concatenate([t for t, _ in counted] or [np.zeros(0, np.uint64)])
        times = np.concatenate([n for _, n in counted] or [np.zeros(0)])
        item = np.repeat(np.arange(len(kept)), [len(t) for t, _ in counted])
        self.terms, which, frequency = np.unique(terms, return_inverse=True, return_counts=True)
        length = np.array([len(whole[i]) for i in kept], float)
        if every is None:
            every = ItemStatistics(len(kept), float(length.mean()) if kept else 1.0, int(length.max(initial=1)), self.terms, frequency)
        self.longest = every.longest
        frequency = every.frequency[np.searchsorted(every.terms, self.terms)]
        idf = np.log(1 + (every.items - frequency + 0.5) / (frequency + 0.5))
        norm = K1 * (1 - B + B * length / max(every.mean_length, 1))
        impact = idf[which] * times * (K1 + 1) / (times + norm[item])
        impact /= np.bincount(item, impact, minlength=len(kept))[item]
        order = np.lexsort((item, which))
        self.items, self.impacts = item[order], impact[order]
        self.first = np.searchsorted(which[order], np.arange(len(self.terms) + 1))
        self.block_most = np.zeros((len(self.terms), -(-len(kept) // BLOCK_ITEMS)), np.float32)
        np.maximum.at(self.block_most, (which, item // BLOCK_ITEMS), impact)

    def lookup(self, words: np.ndarray) -> np.ndarray:
        """The term number of each word; -1 for words of no item."""
        if len(self.terms) == 0:
            return np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        return np.where(self.terms[at] == words, at, -1)

    def search(self, terms: np.ndarray, threshold: float) -> list[tuple[int, float]]:
        """Every item that scores at least ``threshold`` for these distinct terms, by block-max WAND.

        Blocks whose bounds add up to less are skipped whole.  In the others, a
        pivot is the first item at which the bounds of the terms seen so far
        reach the threshold; items before it are skipped.
        """
        slack = 1e-5  # the bounds are single precision
        found = []
        for block in np.flatnonzero(self.block_most[terms].sum(0) >= threshold - slack):
            stop = (block + 1) * BLOCK_ITEMS
            ends = {int(t): int(self.first[t + 1]) for t in terms if self.block_most[t, block] > 0}
            at = {t: self._seek(int(self.first[t]), end, block * BLOCK_ITEMS) for t, end in ends.items()}
            while True:
                live = sorted((int(self.items[at[t]]), t) for t, end in ends.items() if at[t] < end and self.items[at[t]] < stop)
                bound, pivot = 0.0, None
                for item, t in live:
                    bound += self.block_most[t, block]
                    if bound >= threshold - slack:
                        pivot = item
                        break
                if pivot is None:
                    break
                if live[0][0] == pivot:
                    score = float(sum(self.impacts[at[t]] for item, t in live if item == pivot))
                    if score >= threshold:
                        found.append((pivot, score))
                    pivot += 1
                for item, t in live:
                    if item < pivot:
                        at[t] = self._seek(at[t], ends[t], pivot)
        return found

    def _seek(self, start: int, end: int, item: int) -> int:
        """The first posting from ``start`` on that belongs to ``item`` or a later one."""
        return start + int(np.searchsorted(self.items[start:end], item))

    def leaks(self, words: np.ndarray, least_score: float, least_overlap: float) -> dict[int, tuple[float, float, float]]:
        """The leaked items of one text: item number to score, question overlap and answer overlap.

        Passages are twice as long as the longest item and overlap by half, so
        every occurrence of an item lies within one.
        """
        term = self.lookup(words)
        step = self.longest
        out: dict[int, tuple[float, float, float]] = {}
        for start in range(0, max(1, len(words) - step), step):
            own = np.unique(term[start : start + 2 * step])
            hits = self.search(own[own >= 0], least_score)
            passage = words[start : start + 2 * step] if hits else None
            for item, score in hits:
                overlaps = [self._overlap(side[item], passage) for side in self.sides]
                if min(overlaps) >= least_overlap:
                    out[item] = max(out.get(item, (0.0, 0.0, 0.0)), (score, *overlaps))
        return out

    @staticmethod
    def _overlap(side: np.ndarray, passage: np.ndarray) -> float:
        """The share of one side's word runs that the passage holds; an empty side is always held."""
        if len(side) == 0:
            return 1.0
        runs = shingle_hashes(passage, OVERLAP_WORDS)
        held = np.isin(side, runs).mean()
        if held < 1 and len(side) == 1:  # a side of one or two words has one run of its own length
            held = max(np.isin(side, shingle_hashes(passage, size)).mean() for size in range(1, OVERLAP_WORDS + 1))
        return float(held)


def benchmark_leaks(
    docs: DataFrame,
    items: DataFrame,
    least_score: float = LEAST_SCORE,
    least_overlap: float = LEAST_OVERLAP,
    items_per_index: int = ITEMS_PER_INDEX,
) -> DataFrame:
    """``doc_id, item_id, score, question_overlap, answer_overlap`` of every leaked item.

    ``docs`` needs ``doc_id`` and ``text``; ``items`` needs ``item_id``,
    ``question`` and ``answer``; other columns are ignored.  Texts are compared
    by words, whatever their case and punctuation.  Null texts count as empty;
    items without any word and rows without an id take no part.  Repeated
    items are each reported.  Without documents or items the result is empty.

    Word weights and lengths are counted over all items, so the result does
    not depend on how many fit into an index.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    items = items.select("item_id", "question", "answer").where("item_id is not null")
    passes = max(1, -(-items.count() // (items_per_index * INDEXES_PER_PASS)))
    items = stored(items.withColumn("pass", F.pmod(F.xxhash64("item_id"), F.lit(passes)).cast("int")), "benchmark-items")
    lengths, frequencies = item_statistics(items)
    found = None
    for number in range(passes):
        rows = items.where(F.col("pass") == number).orderBy("item_id", "question", "answer").collect()
        terms = frequencies.where(F.array_contains("passes", number)).select("term", "n").toPandas()
        order = np.argsort(terms["term"].to_numpy(np.int64).view(np.uint64))
        every = ItemStatistics(*lengths, terms["term"].to_numpy(np.int64).view(np.uint64)[order], terms["n"].to_numpy(np.int64)[order])
        indexes = []
        for at in range(0, len(rows), items_per_index):
            ids, questions, answers = zip(*[(r["item_id"], r["question"], r["answer"]) for r in rows[at : at + items_per_index]], strict=True)
            indexes.append(ItemIndex(list(ids), list(questions), list(answers), every))
        leaks = docs.mapInArrow(_leak_finder(indexes, least_score, least_overlap), "doc_id long, item_id long, score double, question_overlap double, answer_overlap double")
        found = leaks if found is None else found.union(leaks)
    return found


def item_statistics(items: DataFrame) -> tuple[tuple[int, float, int], DataFrame]:
    """Number, mean length and greatest length of the items that have words; and ``term, n, passes`` of every term.

    ``n`` counts the items that hold the term, ``passes`` lists the passes
    that these belong to.
    """

    def words_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch.column("pass").to_pylist()
            for first, words, bounds in hashed_words(batch.column("text")):
                texts = [words[bounds[i] : bounds[i + 1]] for i in range(len(bounds) - 1)]
                columns = [
                    pa.array(numbers[first : first + len(texts)], pa.int32()),
                    pa.array([len(t) for t in texts], pa.int64()),
                    pa.array([np.unique(t).view(np.int64) for t in texts], pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["pass", "length", "terms"])

    whole = items.select("pass", F.concat_ws(" ", "question", "answer").alias("text"))
    described = stored(whole.mapInArrow(words_of, "pass int, length long, terms array<long>").where("length > 0"), "item-words")
    total = described.agg(F.count(F.lit(1)).alias("n"), F.avg("length").alias("mean"), F.max("length").alias("longest")).first()
    terms = described.select("pass", F.explode("terms").alias("term"))
    frequencies = terms.groupBy("term").agg(F.count(F.lit(1)).alias("n"), F.collect_set("pass").alias("passes"))
    return (total["n"], total["mean"] or 1.0, total["longest"] or 1), stored(frequencies, "item-terms")


def _leak_finder(indexes: list[ItemIndex], least_score: float, least_overlap: float):
    names = ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"]
    types = {"doc_id": "int64", "item_id": "int64"}

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            rows = [
                (ids[first + i], index.ids[item], *scores)
                for first, words, bounds in hashed_words(batch.column("text"))
                for i in range(len(bounds) - 1)
                for index in indexes
                for item, scores in index.leaks(words[bounds[i] : bounds[i + 1]], least_score, least_overlap).items()
            ]
            table = pd.DataFrame(rows, columns=names).astype({n: types.get(n, "float64") for n in names})
            yield pa.RecordBatch.from_pandas(table, preserve_index=False)

    return find


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    leaked_id = unused_name(docs, "_leaked_id")
    leaked = benchmark_leaks(docs, items).select(F.col("doc_id").alias(leaked_id)).distinct()
    return docs.join(leaked, docs["doc_id"] == F.col(leaked_id), "left_anti")
