"""Near-duplicate classes by weighted MinHash over TF-IDF word shingles.

How it works:

1. Word document frequencies are counted over all texts into a hashed table of
   fixed size.  A five-word shingle weighs its frequency in the text times the
   mean inverse document frequency of its words.  (A shingle's own document
   frequency would fall with the size of its group of copies, and edited
   shingles would then outweigh the shared ones.)
2. Improved consistent weighted sampling draws 64 samples per text, so that two
   texts agree on a sample with a probability equal to their weighted Jaccard
   similarity.  Sixteen bands of four samples make the candidate buckets.
3. Inside a bucket, only the maximum spanning tree of the estimated
   similarities is kept: at any threshold it connects the same texts as all
   pairs do, with one pair per text.
4. Each remaining pair is verified by its exact weighted Jaccard similarity,
   and verified pairs are joined into classes.
5. An estimate can prefer a text that fails this test to one that passes.  So
   every group of candidates that is still in several classes is compared
   exactly, until no two of its classes hold a similar pair.

Equal texts are classed by a 128-bit hash first and never paired.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnia.llm.components import connected_components
from somnia.llm.tables import array_total, unused_name
from somnia.llm.text import hashed_words, mix, shingle_hashes
from somnia.operators.joins import bounded_broadcast
from somnia.session import stored

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 16, 4
SAMPLES = BANDS * ROWS
IDF_BITS = 18
# Agreement of 64 samples strays from a similarity of 0.8 by 0.05 (one standard
# deviation); pairs four deviations below it are not worth verifying.
LEAST_AGREEMENT = 38
# Texts compared with each other in one task; larger buckets are cut into
# blocks, and every two blocks meet in a task of their own.
BLOCK = 2048


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """In how many texts a word of each hash cell occurs; the last entry counts the texts.

    ``texts`` has one column, ``text``.
    """
    cells = 1 << IDF_BITS

    def count(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(cells + 1)
        for batch in batches:
            total[cells] += len(batch)
            for _, words, bounds in hashed_words(batch.column(0)):
                cell = (words >> np.uint64(64 - IDF_BITS)).astype(np.int64)
                owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                once = np.unique((owner << IDF_BITS) | cell)
                total[:cells] += np.bincount(once & (cells - 1), minlength=cells)
        return total

    return array_total(texts, count, cells + 1)


def idf_table(frequencies: np.ndarray) -> np.ndarray:
    """Smoothed inverse document frequency of each hash cell, above 1."""
    n = frequencies[-1]
    return (1 + np.log((n + 1) / (frequencies[:-1] + 1))).astype(np.float32)


def weighted_shingles(words: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of a text in order of their hash, and their TF-IDF weights."""
    shingles = shingle_hashes(words, SHINGLE)
    if len(shingles) == 0:
        return shingles, np.zeros(0, np.float32)
    size = len(words) - len(shingles) + 1
    sums = np.concatenate([[0.0], np.cumsum(idf[(words >> np.uint64(64 - IDF_BITS)).astype(np.int64)], dtype=np.float64)])
    distinct, at, times = np.unique(shingles, return_index=True, return_counts=True)
    return distinct, ((sums[at + size] - sums[at]) / size * times).astype(np.float32)


class WeightedSampler:
    """Consistent weighted samples: equal sets of weights always draw equal samples.

    The random variables of a shingle and sample (two gamma, one uniform) are
    looked up by hash in one table of 65,536 draws.
    """

    def __init__(self, samples: int = SAMPLES, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.rate = rng.gamma(2.0, 1.0, 1 << 16).astype(np.float32)
        self.log_c = np.log(rng.gamma(2.0, 1.0, 1 << 16)).astype(np.float32)
        self.shift = rng.random(1 << 16).astype(np.float32)
        self.factors = (rng.integers(1, 1 << 63, samples, dtype=np.uint64) | np.uint64(1))[:, None]

    def __call__(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """One 64-bit sample identity per sample, for a text with at least one shingle."""
        best = np.full(len(self.factors), np.inf, np.float32)
        out = np.zeros(len(self.factors), np.uint64)
        rows = np.arange(len(self.factors))
        for i in range(0, len(shingles), 1024):
            part, log_weight = shingles[i : i + 1024], np.log(weights[i : i + 1024])
            draw = ((part * self.factors) >> np.uint64(48)).astype(np.uint16)
            rate, shift = self.rate[draw], self.shift[draw]
            level = np.floor(log_weight / rate + shift)
            cost = self.log_c[draw] - rate * (level - shift + 1)
            at = cost.argmin(1)
            least = cost[rows, at]
            better = least < best
            names = mix(part[at] + level[rows, at].astype(np.int64).astype(np.uint64))
            out = np.where(better, names, out)
            best = np.minimum(best, least)
        return out


def sketches(docs: DataFrame, idf: np.ndarray) -> DataFrame:
    """Each text's id and 128-bit hash, its band keys, and 16 bits of each sample.

    A text without words has no bands.
    """

    def draw(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = WeightedSampler()
        for batch in batches:
            bands, codes = [], []
            for _, words, bounds in hashed_words(batch.column("text")):
                for i in range(len(bounds) - 1):
                    own = words[bounds[i] : bounds[i + 1]]
                    if len(own) == 0:
                        bands.append(None)
                        codes.append(None)
                        continue
                    drawn = sampler(*weighted_shingles(own, idf))
                    keys = band_keys(drawn.reshape(BANDS, ROWS))
                    bands.append(keys.view(np.int64))
                    codes.append(drawn.astype(np.uint16).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("h1"), batch.column("h2"), pa.array(bands, pa.list_(pa.int64())), pa.array(codes, pa.binary())],
                ["doc_id", "h1", "h2", "bands", "codes"],
            )

    return docs.select("doc_id", "text", *_text_hash()).mapInArrow(
        draw, "doc_id long, h1 long, h2 long, bands array<long>, codes binary"
    )


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One key per band from its samples and its number."""
    keys = np.arange(len(samples), dtype=np.uint64) + np.uint64(1)
    for k in range(samples.shape[1]):
        keys = mix(keys * np.uint64(31) + samples[:, k])
    return keys


def _text_hash():
    text = F.coalesce(F.col("text"), F.lit(""))
    return F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(1), text).alias("h2")


def spanning_pairs(codes: np.ndarray) -> Iterator[tuple[int, int]]:
    """The maximum spanning tree over sample agreement, without its hopeless pairs."""
    n = len(codes)
    agreement = np.full(n, -1)
    parent = np.zeros(n, np.int64)
    outside = np.ones(n, bool)
    now = 0
    for _ in range(n - 1):
        outside[now] = False
        agree = np.count_nonzero(codes == codes[now], axis=1)
        closer = outside & (agree > agreement)
        agreement[closer], parent[closer] = agree[closer], now
        now = int(np.where(outside, agreement, -2).argmax())
        if agreement[now] >= LEAST_AGREEMENT:
            yield int(parent[now]), now


def candidate_pairs(texts: DataFrame) -> DataFrame:
    """Pairs (a, b) of distinct texts that may be near duplicates, about one per text and bucket.

    ``part`` names the group of texts that a pair helps to connect, the same
    for the same texts in several buckets, and ``size`` counts them.
    """
    rows = texts.select("doc_id", F.explode("bands").alias("band"))
    sizes = rows.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    sizes = stored(sizes, "buckets")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    meetings = F.when(blocks == 1, F.array(F.lit(0))).otherwise(
        F.transform(
            F.filter(F.sequence(F.lit(0), blocks - 1), lambda other: other != own),
            lambda other: (F.least(own, other) * blocks + F.greatest(own, other)).cast("int"),
        )
    )
    members = rows.join(sizes, "band").select("doc_id", "band", F.explode(meetings).alias("block"))
    members = members.join(texts.select("doc_id", "codes"), "doc_id")

    def pairs(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            band, block = batch["band"].to_numpy(), batch["block"].to_numpy()
            cuts = np.flatnonzero((band[1:] != band[:-1]) | (block[1:] != block[:-1])) + 1
            last = int(cuts[-1]) if len(cuts) else 0
            yield _pairs_of(batch.iloc[:last], cuts)
            rest = batch.iloc[last:]
        if rest is not None:
            yield _pairs_of(rest, np.array([len(rest)]))

    return (
        members.repartition("band", "block")
        .sortWithinPartitions("band", "block", "doc_id")
        .mapInPandas(pairs, "part long, size int, a long, b long")
        .distinct()
    )


def _pairs_of(rows: pd.DataFrame, cuts: np.ndarray) -> pd.DataFrame:
    ids = rows["doc_id"].to_numpy()
    codes = np.frombuffer(b"".join(rows["codes"]), np.uint16).reshape(len(rows), SAMPLES)
    found, start = [], 0
    for end in cuts:
        reached = set()
        for i, j in spanning_pairs(codes[start:end]):
            # A tree is walked whole before the next one starts.
            found.append((start + i, start + j, i not in reached))
            reached |= {i, j}
        start = end
    edges = np.array(found, np.int64).reshape(-1, 3)
    pairs, tree = ids[edges[:, :2]], np.cumsum(edges[:, 2]) - 1
    first = np.flatnonzero(edges[:, 2])
    names = mix(pairs.astype(np.uint64))
    part = np.add.reduceat(names[:, 1], first) + names[first, 0] if len(first) else np.zeros(0, np.uint64)
    size = np.bincount(tree, minlength=len(first)) + 1
    return pd.DataFrame({"part": part.view(np.int64)[tree], "size": size[tree].astype(np.int32), "a": pairs.min(1), "b": pairs.max(1)})


def similarity(x: tuple[np.ndarray, np.ndarray], y: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity: the shared weight over the joint weight."""
    _, i, j = np.intersect1d(x[0], y[0], assume_unique=True, return_indices=True)
    shared = float(np.minimum(x[1][i], y[1][j]).sum(dtype=np.float64))
    joint = float(x[1].sum(dtype=np.float64) + y[1].sum(dtype=np.float64)) - shared
    return shared / joint if joint else 0.0


def _texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text").join(bounded_broadcast(ids.distinct()), "doc_id", "left_semi")


def _shingled(texts: pa.Array, idf: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for _, words, bounds in hashed_words(texts):
        for i in range(len(bounds) - 1):
            yield weighted_shingles(words[bounds[i] : bounds[i + 1]], idf)


def verified_links(docs: DataFrame, pairs: DataFrame, idf: np.ndarray, threshold: float) -> DataFrame:
    """The pairs whose exact weighted Jaccard similarity reaches the threshold."""
    texts = _texts_of(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
    joined = pairs.join(texts.withColumnsRenamed({"doc_id": "a", "text": "text_a"}), "a").join(
        texts.withColumnsRenamed({"doc_id": "b", "text": "text_b"}), "b"
    )

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [_shingled(batch.column(name), idf) for name in ("text_a", "text_b")]
            alike = [similarity(x, y) >= threshold for x, y in zip(*sides, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    return joined.select("a", "b", "text_a", "text_b").mapInArrow(verify, "a long, b long")


def joining_pairs(sets: list[tuple[np.ndarray, np.ndarray]], classes: np.ndarray, threshold: float) -> list[tuple[int, int]]:
    """Similar pairs that join the classes of a group, until no two classes hold another one.

    ``sets`` has the weighted shingles of each text.  A text is compared with
    all others at once, through the lists of texts that hold its shingles.
    """
    n = len(sets)
    bounds = np.concatenate([[0], np.cumsum([len(names) for names, _ in sets])])
    owner = np.repeat(np.arange(n), np.diff(bounds))
    weights = np.concatenate([w for _, w in sets])
    _, term, holders = np.unique(np.concatenate([names for names, _ in sets]), return_inverse=True, return_counts=True)
    first = np.cumsum(holders) - holders
    order = np.argsort(term, kind="stable")
    holder, held = owner[order], weights[order]
    total = np.bincount(owner, weights, minlength=n)

    def similarities(i: int) -> np.ndarray:
        own = slice(bounds[i], bounds[i + 1])
        times = holders[term[own]]
        at = np.repeat(first[term[own]] - np.cumsum(times) + times, times) + np.arange(times.sum())
        shared = np.bincount(holder[at], np.minimum(np.repeat(weights[own], times), held[at]), minlength=n)
        return shared / (total + total[i] - shared)

    _, label, members = np.unique(classes, return_inverse=True, return_counts=True)
    found = []
    # Of any two classes, one is not the largest: its texts meet all others.
    for i in np.flatnonzero(label != members.argmax()):
        apart = label != label[i]
        if not apart.any():
            break
        for j in np.flatnonzero(apart & (similarities(i) >= threshold)):
            if label[j] != label[i]:
                found.append((int(i), int(j)))
                label[label == label[j]] = label[i]
    return found


def missing_links(docs: DataFrame, pairs: DataFrame, classes: DataFrame, idf: np.ndarray, threshold: float) -> DataFrame:
    """Links between the ``classes`` of texts that ``pairs`` would connect but verification left apart.

    A group of two texts needs no second look: its only pair was verified.
    """
    members = pairs.where("size > 2").select("part", F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    members = stored(
        members.join(classes.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
            "part", "doc_id", F.coalesce("component", "doc_id").alias("class_id")
        ),
        "group-members",
    )
    apart = members.groupBy("part").agg(F.min("class_id").alias("least"), F.max("class_id").alias("most")).where("least < most")
    members = stored(members.join(bounded_broadcast(stored(apart.select("part"), "open-groups")), "part"), "group-members")
    texts = _texts_of(docs, members.select("doc_id")).join(bounded_broadcast(members), "doc_id")

    def compare(group: pa.Table) -> pa.Table:
        sets = [s for chunk in group.column("text").chunks for s in _shingled(chunk, idf)]
        ids = group.column("doc_id").to_numpy()
        found = np.array(joining_pairs(sets, group.column("class_id").to_numpy(), threshold), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[found[:, 0]], "b": ids[found[:, 1]]})

    return texts.select("part", "doc_id", "class_id", "text").groupBy("part").applyInArrow(compare, "a long, b long")


def near_duplicate_classes(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """One row per document: ``doc_id`` and ``class_id``, the smallest id of its class.

    ``docs`` needs ``doc_id`` (long, unique) and ``text``; other columns are
    ignored.  Two documents share a class when a chain of equal texts or of
    texts with a weighted Jaccard similarity of at least ``threshold`` links
    them.  A null text counts as empty; texts without any word are alike only
    when equal; a text under five words is one shingle.  Rows without an id
    take no part.  An empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    idf = idf_table(document_frequencies(docs.select("text")))
    drawn = stored(sketches(docs, idf), "sketches")
    copies = drawn.groupBy("h1", "h2").agg(F.min("doc_id").alias("doc_id"))
    first = stored(copies, "texts")
    texts = stored(drawn.where("bands is not null").join(first.select("doc_id"), "doc_id", "left_semi"), "sketches")
    pairs = stored(candidate_pairs(texts), "pairs")
    classes = stored(connected_components(verified_links(docs, pairs.select("a", "b").distinct(), idf, threshold)), "classes")
    missing = stored(missing_links(docs, pairs, classes, idf, threshold), "links")
    if not missing.isEmpty():
        classes = connected_components(classes.select(F.col("id").alias("a"), F.col("component").alias("b")).union(missing))
    named = stored(
        first.join(classes.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
            "h1", "h2", F.coalesce("component", "doc_id").alias("class_id")
        ),
        "classes",
    )
    return drawn.select("doc_id", "h1", "h2").join(named, ["h1", "h2"]).select("doc_id", "class_id")


def keep_one_per_class(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """The documents without all but the smallest id of each near-duplicate class.

    All columns are kept; rows without an id are kept as they are.
    """
    copy_id = unused_name(docs, "_copy_id")
    others = near_duplicate_classes(docs, threshold).where("doc_id <> class_id").select(F.col("doc_id").alias(copy_id))
    return docs.join(others, docs["doc_id"] == F.col(copy_id), "left_anti")
