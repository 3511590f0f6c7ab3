"""Words that differ by one edit, and the common spelling each rare one stands for.

Two words one edit apart share either the first or the last half of the
shorter one, so words are brought together by these halves.  There, blocks of
words are laid out as matrices of code points, and every pair of blocks is
compared at once: when the common start and the common end of two words add up
to the longer length minus one, one insertion, deletion or replacement
separates them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnia.session import stored

# Latin letters without and with accents.
LETTERS = r"A-Za-zÀ-ÿ"
LEAST_LENGTH = 6
LEAST_COUNT = 5
# How many times as frequent as a word its usual form must be.
FORM_RATIO = 5
# Words that share a half are split into parts of about this size; every two parts meet in a task of their own.
PART_WORDS = 2048
# Words compared at once with as many others.
_BLOCK = 256
# Rows read, and code points laid out, before they are compared.
_ROWS = 1 << 16
_CODE_POINTS = 1 << 21

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_TILE = ["length", "side", "half", "low", "high"]


def word_counts(texts: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """``(word, n)``: maximal runs of letters in ``text``, A-Z lower-cased, that are long and frequent enough."""
    long = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{least_length},}}"), F.lit(0))
    words = texts.select(F.explode(long).alias("word")).select(F.translate("word", _UPPER, _LOWER).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)


def _halves(words: DataFrame, least_length: int) -> DataFrame:
    """Every word under the first and last half of its own length and of the next smaller one."""
    own = F.char_length("word")
    lengths = words.select("word", "n", F.explode(F.array(own, own - 1)).alias("length")).where(F.col("length") >= least_length)
    half = F.floor(F.col("length") / 2).cast("int")
    sides = F.array(
        F.struct(F.lit(0).alias("side"), F.substring("word", F.lit(1), half).alias("half")),
        F.struct(F.lit(1).alias("side"), F.right("word", F.col("length") - half).alias("half")),
    )
    return lengths.select("word", "n", "length", F.inline(sides))


def _tiles(words: DataFrame, least_length: int, part_words: int) -> DataFrame:
    """Words under their halves, large groups split so that every two parts meet once.

    A word of part ``i`` goes to every tile ``(low, high)`` that names ``i``.
    """
    keys = _halves(words, least_length)
    groups = keys.groupBy("length", "side", "half").count()
    large = groups.where(F.col("count") > part_words).withColumn("parts", F.ceil(F.col("count") / part_words).cast("int"))
    split = keys.join(large.drop("count"), ["length", "side", "half"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    split = split.withColumn("part", F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"))
    met = split.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return met.select("length", "side", "half", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "word", "n")


def _common_start(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many code points every row of ``a`` shares with every row of ``b`` from the start; zeros pad both."""
    same = np.ones((len(a), len(b)), bool)
    length = np.zeros((len(a), len(b)), np.int32)
    for x, y in zip(a.T, b.T, strict=True):
        same &= (x[:, None] == y) & (x[:, None] != 0)
        if not same.any():
            break
        length += same
    return length


def near_pairs(words: np.ndarray, tile: np.ndarray, length: np.ndarray, side: np.ndarray, part: np.ndarray, alone: np.ndarray) -> np.ndarray:
    """Rows ``i`` and ``j`` of all words one edit apart in a tile, each pair once.

    The rows of a tile stand together.  A tile of length ``m`` pairs its words
    of length ``m`` with each other and with those of length ``m + 1``.  Words
    that share their first half meet only under that half (``side`` 0), and
    words of one part only in the tile where that part is ``alone``.
    """
    points = words.view(np.uint32).reshape(len(words), -1)
    own = np.count_nonzero(points, axis=1)
    back = own[:, None] - 1 - np.arange(points.shape[1])
    reverse = np.where(back >= 0, np.take_along_axis(points, np.maximum(back, 0), 1), 0)
    found = [np.zeros((2, 0), np.int64)]
    for i in range(0, len(words), _BLOCK):
        a = slice(i, i + _BLOCK)
        for j in range(i, len(words), _BLOCK):
            if tile[j] != tile[a][-1] and j > i:
                break
            b = slice(j, j + _BLOCK)
            pair = (tile[a][:, None] == tile[b]) & (np.minimum(own[a][:, None], own[b]) == length[b])
            pair &= alone[b] | (part[a][:, None] != part[b])
            start = _common_start(points[a], points[b])
            pair &= (side[b] == 0) | (start < length[b] // 2)
            pair &= start + _common_start(reverse[a], reverse[b]) >= np.maximum(own[a][:, None], own[b]) - 1
            rows = np.stack(np.nonzero(pair)) + [[i], [j]]
            found.append(rows[:, rows[0] < rows[1]])
    return np.concatenate(found, 1)


def _compared(rows: pa.Table) -> pa.RecordBatch:
    """For every word of some whole tiles that has near words: their number, and the most frequent one."""
    column = {name: rows.column(name).to_numpy() for name in ("length", "side", "low", "high", "part", "n")}
    words = np.array(rows.column("word").to_pylist(), np.str_)
    tile = np.cumsum(_opens(rows))
    i, j = near_pairs(words, tile, column["length"], column["side"], column["part"], column["low"] == column["high"])
    one, other = np.concatenate([i, j]), np.concatenate([j, i])
    order = np.lexsort((words, -column["n"]))
    rank = np.empty(len(words), np.int64)
    rank[order] = np.arange(len(words))
    best = np.full(len(words), len(words))
    np.minimum.at(best, one, rank[other])
    near = np.bincount(one, minlength=len(words))
    hit = np.flatnonzero(near)
    best = order[best[hit]]
    columns = [words[hit], near[hit], words[best], column["n"][best]]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["word", "n_near", "near", "near_n"])


def _opens(rows: pa.Table) -> np.ndarray:
    """Whether each row is the first of its tile."""
    opens = np.zeros(len(rows), bool)
    opens[:1] = True
    for name in _TILE:
        values = rows.column(name).to_numpy()
        opens[1:] |= values[1:] != values[:-1]
    return opens


def _compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare sorted tiles, as many at a time as fit in memory together; one tile is never cut."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= _ROWS:
            rows = pa.Table.from_batches(held)
            last = int(np.flatnonzero(_opens(rows))[-1])
            yield from _in_pieces(rows.slice(0, last))
            held = rows.slice(last).to_batches()
    if held:
        yield from _in_pieces(pa.Table.from_batches(held))


def _in_pieces(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Whole tiles whose words, padded to the longest, stay within ``_CODE_POINTS`` where that is possible."""
    if len(rows) == 0:
        return
    ends = np.append(np.flatnonzero(_opens(rows))[1:], len(rows))
    width = rows.column("length").to_numpy()[ends - 1] + 1  # ascending: tiles are sorted by length first
    start = 0
    while start < len(rows):
        stop = int(max(ends[(ends - start) * width <= _CODE_POINTS].max(initial=0), ends[ends > start][0]))
        yield _compared(rows.slice(start, stop - start))
        start = stop


def near_words(words: DataFrame, least_length: int = LEAST_LENGTH, part_words: int = PART_WORDS) -> DataFrame:
    """For each word with near words: ``n_near``, and the most frequent one as ``near`` with its ``near_n``.

    ``words`` has distinct words of at least ``least_length`` code points and
    their counts ``n``.  Of equally frequent near words, the smallest counts.
    """
    tiles = _tiles(words, least_length, part_words).repartition(*_TILE).sortWithinPartitions(*_TILE)
    partial = tiles.mapInArrow(_compare_tiles, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    found = partial.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    return found.select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.less")).alias("near_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for every word with a form: the last word that its forms lead to.

    Each round doubles the steps taken.  Counts grow by a factor with every
    step, so the chains are short.
    """
    paths = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = paths.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = paths.join(onward, "root", "left")
        moved = stored(moved.select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        paths = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return paths


def spelling_variants(
    texts: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT, ratio: int = FORM_RATIO, part_words: int = PART_WORDS
) -> DataFrame:
    """The words of all texts, with the usual spelling of each.

    ``texts`` needs ``text``; other columns are ignored.  A word is a run of
    Latin letters of at least ``least_length`` code points that occurs at least
    ``least_count`` times, A-Z lower-cased.  Returns ``word``, its count ``n``,
    ``n_near`` (how many words are one edit away), ``form`` (the most frequent
    of these, if it is at least ``ratio`` times as frequent; the smallest of
    equals) with its count ``form_n``, and ``root``, where the forms lead to.
    Null and empty texts have no words; repeated rows count again; an empty
    table gives an empty result.
    """
    words = stored(word_counts(texts, least_length, least_count), "words")
    usual = F.col("near_n") >= ratio * F.col("n")
    found = words.join(near_words(words, least_length, part_words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("near")).alias("form"), F.when(usual, F.col("near_n")).alias("form_n")
    )
    found = stored(found, "forms")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
