"""Stretches of words that repeat with a period, found tile by tile.

A run is a stretch of consecutive words with smallest period ``q`` (words
``q`` apart are equal) that repeats at least four times, has at least six words
and cannot be extended.  Periods are searched by octave (1, 2-3, 4-7, ...).  A
long document is cut into overlapping tiles, longer ones for longer periods,
and every tile is solved on its own.  Fragments of one run are then brought
together by document and period and joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from somnia.llm.text import mix

LEAST_WORDS = 6
LEAST_REPEATS = 4
# Words of a tile for all but the longest periods.
TILE_WORDS = 1 << 14
# A tile is at least this many times as long as the shortest period of its octave.
_TILE_PERIODS = 16
# Neighbouring tiles share this many times that period: enough to see three periods on either side.
_OVERLAP_PERIODS = 5
# Words of short texts solved together.
_WORDS_AT_ONCE = 1 << 16

_FIELDS = ("start", "length", "period")
_RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in _FIELDS]))


def _coded(words: list[bytes]) -> np.ndarray:
    """A number for each word, equal for equal words."""
    column = np.empty(len(words), object)
    column[:] = words
    return pd.factorize(column)[0].astype(np.int64)


def _extended(prints: list[np.ndarray], at: np.ndarray, period: np.ndarray, octave: int, step: int) -> np.ndarray:
    """How far words go on being equal to those a period before, from ``at`` on (``step`` 1) or backwards (-1).

    Looks at fewer than ``2**octave`` words: ever shorter windows are compared, as in a binary search.
    """
    at = at.copy()
    for k in range(octave - 1, -1, -1):
        window = prints[k]
        left = at if step > 0 else at - (1 << k)
        fits = (left >= period) & (left < len(window))
        left = np.where(fits, left, period)
        same = fits & (window[np.minimum(left, len(window) - 1)] == window[np.minimum(left - period, len(window) - 1)])
        at += np.where(same, step << k, 0)
    return at


def repeated_stretches(codes: np.ndarray, octaves: int) -> np.ndarray:
    """Rows ``(period, start, stop)``: words ``start`` to ``stop`` equal those ``period`` before, as far as that holds.

    Finds every such stretch of at least three times its period, for all
    smallest periods under ``2**octaves``, and possibly some shorter ones.
    ``prints[k][i]`` stands for the ``2**k`` words from ``i`` on.  A long
    enough stretch contains a boundary (a multiple of the octave's shortest
    period) whose next ``2**(k + 1)`` words equal those a period before.
    """
    n = len(codes)
    prints = [mix(codes.astype(np.uint64) + np.uint64(1))]
    reach = np.zeros(n, np.int64)  # the furthest end of any repetition that begins at or before a word
    found = []
    for k in range(octaves):
        s = 1 << k
        if n < 2 * s + s:
            break
        last = prints[-1]
        prints.append(mix(last[:-s] * np.uint64(0x9E3779B97F4A7C15) + (last[s:] ^ np.uint64(0xC2B2AE3D27D4EB4F))))
        window = prints[-1]
        # Row r compares boundary (r + 2) * s with the words 2 * s - 1 to s before it.
        rows = (len(window) - 2 * s - 1) // s + 1
        if rows <= 0:
            before = np.zeros((0, s), bool)
        else:
            earlier = window[1 : 1 + rows * s].reshape(rows, s)
            before = earlier == window[2 * s :: s][:rows, None]
        row, place = np.nonzero(before)
        at, period = (row + 2) * s, 2 * s - 1 - place
        if s <= len(window) - 1 and window[s] == window[0]:  # the first boundary can only meet the first word
            at, period = np.append(at, s), np.append(period, s)
        # Words inside a repetition of a smaller period repeat with its multiples too.
        new = reach[at - period] < at + 2 * s
        at, period = at[new], period[new]
        if not len(at):
            continue
        order = np.lexsort((at, period))
        at, period = at[order], period[order]
        opens = np.ones(len(at), bool)
        opens[1:] = (period[1:] != period[:-1]) | (at[1:] != at[:-1] + s)
        first, final = at[opens], at[np.append(np.flatnonzero(opens)[1:], len(at)) - 1]
        period = period[opens]
        start = _extended(prints, first, period, k, -1)
        stop = _extended(prints, final + 2 * s, period, k, 1)
        found.append(np.stack([period, start, stop], 1))
        np.maximum.at(reach, start - period, stop)
        reach = np.maximum.accumulate(reach)
    return np.concatenate(found) if found else np.zeros((0, 3), np.int64)


def _octaves(words: int) -> int:
    """Octaves of periods that can repeat often enough in so many words."""
    return max(words // LEAST_REPEATS, 0).bit_length()


def _runs(stretches: np.ndarray) -> np.ndarray:
    """Rows ``(start, length, period)`` of the stretches that are long enough, by start and period."""
    period, start, stop = stretches.T
    length = stop - start + period
    keep = length >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
    runs = np.stack([(start - period)[keep], length[keep], period[keep]], 1)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _text_bytes(column: pa.Array) -> Iterator[bytes]:
    for text in column:
        value = text.as_py()
        yield b"" if value is None else value.encode("utf-8", "surrogatepass")


@F.arrow_udf(_RUNS)
def _runs_of_short_texts(column: pa.Array) -> pa.Array:
    """The runs of texts that fit into one tile; many texts are solved at once."""
    out: list[list[dict]] = []
    words: list[bytes] = []
    bounds = [0]

    def solve() -> None:
        codes = _coded(words)
        ends = np.array(bounds[1:], np.int64) - 1
        codes[ends] = -2 - np.arange(len(ends))  # a code of its own after every text: no run crosses it
        longest = int(np.diff(bounds).max(initial=0))
        runs = _runs(repeated_stretches(codes, _octaves(longest)))
        owner = np.searchsorted(ends, runs[:, 0], side="left")
        rows: list[list[dict]] = [[] for _ in ends]
        for text, (start, length, period) in zip(owner.tolist(), runs.tolist(), strict=True):
            rows[text].append({"start": start - bounds[text], "length": length, "period": period})
        out.extend(rows)

    for text in _text_bytes(column):
        words += text.split()
        words.append(b"")
        bounds.append(len(words))
        if len(words) >= _WORDS_AT_ONCE:
            solve()
            words, bounds = [], [0]
    if len(bounds) > 1:
        solve()
    return pa.array(out, pa.list_(pa.struct([(name, pa.int64()) for name in _FIELDS])))


def _tiles(n: int, tile_words: int) -> Iterator[tuple[int, int, int, int]]:
    """``(first octave, octaves, start, stop)`` of every tile of a text of ``n`` words."""
    octaves, low = _octaves(n), 0
    while low < octaves:
        # All octaves that a tile of the least size can serve share it.
        high = min(octaves, max(low + 1, (tile_words // _TILE_PERIODS).bit_length()))
        period = 1 << (high - 1)
        size, shared = max(tile_words, _TILE_PERIODS * period), _OVERLAP_PERIODS * period
        start = 0
        while True:
            yield low, high, start, min(start + size, n)
            if start + size >= n:
                break
            start += size - shared
        low = high


def document_tiles(docs: DataFrame, tile_words: int) -> DataFrame:
    """Every tile of every text: its octaves, its first word's number, and its words as numbers."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column(0), _text_bytes(batch.column(1)), strict=True):
                codes = _coded(text.split()).astype(np.int32)
                for low, high, start, stop in _tiles(len(codes), tile_words):
                    row = [[key.as_py()], [low], [high], [start], [codes[start:stop].tobytes()]]
                    yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, types, strict=True)], names)

    names = ["doc_id", "low", "high", "start", "codes"]
    types = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary()]
    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, low int, high int, start long, codes binary")


def solved_tiles(tiles: DataFrame) -> DataFrame:
    """The repeated stretches of every tile whose periods belong to its octaves."""

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in batch.to_pylist():
                found = repeated_stretches(np.frombuffer(tile["codes"], np.int32).astype(np.int64), tile["high"])
                found = found[found[:, 0] >= 1 << tile["low"]]
                place = tile["start"]
                columns = [np.full(len(found), tile["doc_id"]), found[:, 0], found[:, 1] + place, found[:, 2] + place]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "period", "start", "stop"])

    return tiles.mapInArrow(solve, "doc_id long, period long, start long, stop long")


def stitched_runs(fragments: DataFrame) -> DataFrame:
    """Fragments joined by document and period, and the runs among them as one sorted list per document."""
    earlier = Window.partitionBy("doc_id", "period").orderBy("start", "stop")
    apart = F.col("start") > F.coalesce(F.max("stop").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1))
    pieces = fragments.withColumn("piece", apart.cast("int")).withColumn("piece", F.sum("piece").over(earlier))
    whole = pieces.groupBy("doc_id", "period", "piece").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    length = F.col("stop") - F.col("start") + F.col("period")
    runs = whole.select("doc_id", (F.col("start") - F.col("period")).alias("start"), length.alias("length"), "period")
    runs = runs.where((F.col("length") >= LEAST_WORDS) & (F.col("length") >= LEAST_REPEATS * F.col("period")))
    return runs.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "length", "period"))).alias("runs"))


@F.arrow_udf(T.StringType())
def _collapsed(column: pa.Array, runs: pa.Array) -> pa.Array:
    out = []
    for text, found in zip(_text_bytes(column), runs, strict=True):
        words = text.split()
        kept, at = [], 0
        for start, stop in sorted((r["start"] + r["period"], r["start"] + r["length"]) for r in found.as_py() or []):
            kept += words[at:start]
            at = max(at, stop)
        out.append(b" ".join(kept + words[at:]).decode("utf-8", "surrogatepass"))
    return pa.array(out, pa.string())


def collapsed_text(text: Column, runs: Column) -> Column:
    """The words of a text, joined by one space, with only the first period of every run."""
    return _collapsed(text, runs)


def periodic_runs(docs: DataFrame, tile_words: int = TILE_WORDS) -> DataFrame:
    """Add ``runs``, a list of ``(start, length, period)`` in words by start and period, and ``collapsed``.

    ``docs`` needs a unique long ``doc_id`` and ``text``.  Words are separated
    by ASCII white space; null, empty and blank texts have no words, no runs and
    an empty ``collapsed``.  Texts are read whole, however long.  Rows with a
    null ``doc_id`` are kept and treated alike.  Other columns pass unchanged,
    except ``runs`` and ``collapsed``, which are replaced.  An empty table gives
    an empty result.

    Texts that cannot fill a tile are solved where they are read.  Tiles of
    longer ones are dealt over all tasks, and only these texts are shuffled.
    """
    docs = docs.drop("runs", "collapsed")
    # A word and its separator take at least two bytes.
    long = F.coalesce(F.octet_length("text") > 2 * tile_words, F.lit(False)) & F.col("doc_id").isNotNull()
    short_docs = docs.where(~long).withColumn("runs", _runs_of_short_texts("text"))
    tiles = document_tiles(docs.where(long), tile_words).repartition("doc_id", "low", "start")
    runs = stitched_runs(solved_tiles(tiles))
    long_docs = docs.where(long).join(runs, "doc_id", "left").select(*docs.columns, "runs")
    found = short_docs.unionByName(long_docs).withColumn("runs", F.coalesce("runs", F.array().cast(_RUNS)))
    return found.withColumn("collapsed", collapsed_text(F.col("text"), F.col("runs")))


def strongest_run(runs: Column) -> Column:
    """The run with the most repeats, compared exactly; the first of equals, and null without runs."""

    def stronger(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    return F.reduce(runs, F.lit(None).cast(_RUNS.elementType), stronger)
