"""Classification quality from (label, prediction) pairs.

Everything derives from one grouped count of the pairs (the confusion
counts): a partial/final aggregation whose output has one row per
(label, prediction) pair that occurs, so the scores cost one pass over the
data whatever its size.  For class c, n_c counts pairs labelled c, p_c pairs
predicted c and tp_c pairs with both; N is the number of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

METRIC_NAMES = ("Accuracy", "Precision", "Recall", "F1-Score")


def confusion_counts(pairs: DataFrame, label: str = "label", prediction: str = "prediction", by: Sequence[str] = ()) -> DataFrame:
    """Counts of each occurring ``(label, prediction)`` pair, optionally per group ``by``."""
    return pairs.groupBy(*by, F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).alias("n")
    )


def class_grid(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every ``(label, prediction)`` pair over the classes seen in either column.

    The classes come from the confusion counts (at most one row per pair of
    classes); the grid is generated by exploding the class set, not by a join.
    """
    classes = counts.select(*by, F.col("label").alias("c")).unionByName(
        counts.select(*by, F.col("prediction").alias("c"))
    )
    sets = classes.groupBy(*by).agg(F.array_sort(F.collect_set("c")).alias("cs"))
    return sets.select(*by, F.explode("cs").alias("label"), "cs").select(
        *by, "label", F.explode("cs").alias("prediction")
    )


def dense_confusion(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The confusion counts over every class pair, zero cells included."""
    grid = class_grid(counts, by)
    keys = [*by, "label", "prediction"]
    return grid.join(counts, keys, "left").select(*keys, F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def class_stats(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per class: n_c, p_c, tp_c, from the confusion counts without a join."""
    actual = counts.select(
        *by, F.col("label").alias("c"), F.col("n").alias("n_c"), F.lit(0).cast("long").alias("p_c"),
        F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0).cast("long").alias("tp_c"),
    )
    predicted = counts.select(
        *by, F.col("prediction").alias("c"), F.lit(0).cast("long").alias("n_c"), F.col("n").alias("p_c"),
        F.lit(0).cast("long").alias("tp_c"),
    )
    return actual.unionByName(predicted).groupBy(*by, "c").agg(
        F.sum("n_c").alias("n_c"), F.sum("p_c").alias("p_c"), F.sum("tp_c").alias("tp_c")
    )


def quality_scores(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row (per group): n_pairs, accuracy and label-weighted precision, recall and F1.

    precision = sum (n_c/N) tp_c/p_c, recall = sum (n_c/N) tp_c/n_c and
    F1 = sum (n_c/N) 2 tp_c/(n_c + p_c); a zero denominator contributes 0.
    All scores are null when there are no pairs.
    """
    st = class_stats(counts, by)
    n_c, p_c, tp_c = F.col("n_c"), F.col("p_c"), F.col("tp_c")
    agg = st.groupBy(*by).agg(
        F.sum(n_c).alias("n_pairs"),
        F.sum(tp_c).alias("tp"),
        F.sum(F.when(p_c > 0, n_c * tp_c / p_c).otherwise(0.0)).alias("wp"),
        F.sum(F.when(n_c > 0, tp_c.cast("double")).otherwise(0.0)).alias("wr"),
        F.sum(F.when(n_c + p_c > 0, n_c * 2.0 * tp_c / (n_c + p_c)).otherwise(0.0)).alias("wf"),
    )
    n = F.col("n_pairs")
    return agg.select(
        *by,
        F.coalesce(n, F.lit(0)).cast("long").alias("n_pairs"),
        F.try_divide(F.col("tp").cast("double"), n).alias("accuracy"),
        F.try_divide(F.col("wp"), n).alias("weighted_precision"),
        F.try_divide(F.col("wr"), n).alias("weighted_recall"),
        F.try_divide(F.col("wf"), n).alias("weighted_f1"),
    )


def overall_scores(counts: DataFrame) -> DataFrame:
    """``quality_scores`` over all pairs: a global aggregate, so exactly one row even for no pairs."""
    return quality_scores(counts)


def metrics_long(report: DataFrame, id_cols: Sequence[str], metric_cols: Sequence[tuple[str, str]]) -> DataFrame:
    """Reshape a wide report into ``(*id_cols, metric, score)``; null scores are kept."""
    renamed = report.select(*id_cols, *[F.col(c).cast("double").alias(name) for c, name in metric_cols])
    return renamed.unpivot(list(id_cols), [name for _, name in metric_cols], "metric", "score")


def _won_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per class of a sorted partition: its positives, negatives and twice the pairs whose positive scores higher.

    A pair with equal scores counts once.  Rows are distinct scores, in order.
    """
    totals: dict[int, list[int]] = {}
    for batch in batches:
        for code, positives, negatives in zip(*(batch.column(name).to_pylist() for name in ("class", "positives", "negatives")), strict=True):
            total = totals.setdefault(code, [0, 0, 0])
            total[2] += positives * (2 * total[1] + negatives)
            total[0] += positives
            total[1] += negatives
    part = TaskContext.get().partitionId()
    rows = [(part, code, *map(Decimal, total)) for code, total in totals.items()]
    types = [pa.int32(), pa.int32(), *[pa.decimal128(38, 0)] * 3]
    columns = list(zip(*rows, strict=True)) or [()] * 5
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["part", "class", "positives", "negatives", "won"])


def roc_auc_one_vs_rest(scored: DataFrame, classes: Sequence[int], label: str = "label") -> DataFrame:
    """Exact area under the ROC curve of each class's probability ``p<c>`` against the rest.

    The area is the share of (positive, negative) pairs whose positive has the
    higher score, ties counting half.  The scores of all classes are sorted
    together, in one shuffle; every part counts its own pairs, and the few
    totals of the parts give the pairs between parts.  Classes without
    positives or without negatives have no row; rows without a label are left
    out.
    """
    scores = F.array(*[F.struct(F.lit(int(c)).alias("class"), F.col(f"p{c}").cast("double").alias("score")) for c in classes])
    rows = scored.where(F.col(label).isNotNull()).select(F.col(label).alias("label"), F.inline(scores))
    own = F.col("label") == F.col("class")
    counted = rows.repartitionByRange("class", "score").groupBy("class", "score").agg(
        F.count_if(own).alias("positives"), F.count_if(~own).alias("negatives")
    )
    total = "decimal(38,0)"
    parts = counted.sortWithinPartitions("class", "score").mapInArrow(
        _won_pairs, f"part int, class int, positives {total}, negatives {total}, won {total}"
    )
    earlier = Window.partitionBy("class").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    lower = F.coalesce(F.sum("negatives").over(earlier), F.lit(0)).cast("double")
    won = F.col("won").cast("double") / 2 + F.col("positives").cast("double") * lower
    found = parts.withColumn("won", won).groupBy("class").agg(
        F.sum("positives").cast("long").alias("positives"), F.sum("negatives").cast("long").alias("negatives"), F.sum("won").alias("won")
    )
    area = F.col("won") / F.col("positives").cast("double") / F.col("negatives")
    return found.where("positives > 0 and negatives > 0").select("class", "positives", "negatives", area.alias("auc"))
