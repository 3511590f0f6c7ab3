"""How far the values of live rows have moved from those a model was trained on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from somnia.session import stored


def _values(numeric: Sequence[str], categorical: Sequence[str]) -> Column:
    """One (feature, number, text) struct per feature of a row."""

    def value(name: str, number: Column, text: Column) -> Column:
        return F.struct(F.lit(name).alias("feature"), number.cast("double").alias("number"), text.cast("string").alias("text"))

    return F.explode(
        F.array(*[value(n, F.col(n), F.lit(None)) for n in numeric], *[value(c, F.lit(None), F.col(c)) for c in categorical])
    )


def feature_drift(
    train: DataFrame, live: DataFrame, numeric: Sequence[str], categorical: Sequence[str], sources: Sequence[str]
) -> DataFrame:
    """``source, feature, live_rows, distance, unseen_share`` per feature and occurring source.

    ``live`` has a column ``source`` with one of ``sources``.  For a numeric
    feature, ``distance`` is the largest gap between the two cumulative
    shares, and values outside the range of ``train`` are unseen.  For a
    category it is half the summed difference of shares, and values that
    ``train`` lacks are unseen; null is a value.  Both are null without train
    rows.  Numeric features hold no nulls.

    Equal values are counted first.  Running totals are kept per range of
    values and carried from range to range, so no task holds all values of a
    feature.
    """
    sides = ["train", *sources]
    value = _values(numeric, categorical)
    rows = train.select(F.lit("train").alias("side"), value.alias("v")).union(live.select("source", value.alias("v")))
    counts = rows.groupBy("v.feature", "v.number", "v.text").agg(*[F.count_if(F.col("side") == s).alias(s) for s in sides])
    ranged = counts.repartitionByRange("feature", "number", "text").withColumn("block", F.spark_partition_id())
    counts = stored(ranged, "feature-values")

    trained = F.when(F.col("train") > 0, F.col("number"))
    blocks = counts.groupBy("feature", "block").agg(
        *[F.sum(s).alias(s) for s in sides], F.min(trained).alias("low"), F.max(trained).alias("high")
    )
    along, whole = Window.partitionBy("feature").orderBy("block"), Window.partitionBy("feature")
    blocks = blocks.select(
        "feature",
        "block",
        *[(F.sum(s).over(along) - F.col(s)).alias(f"{s}_before") for s in sides],
        *[F.sum(s).over(whole).alias(f"{s}_rows") for s in sides],
        F.min("low").over(whole).alias("low"),
        F.max("high").over(whole).alias("high"),
    )
    upto = Window.partitionBy("feature", "block").orderBy("number", "text").rowsBetween(Window.unboundedPreceding, 0)
    is_number = F.col("feature").isin(*numeric)
    unseen = F.when(is_number, (F.col("number") < F.col("low")) | (F.col("number") > F.col("high"))).otherwise(F.col("train") == 0)
    placed = counts.join(blocks, ["feature", "block"]).select(
        "*", unseen.alias("unseen"), *[(F.col(f"{s}_before") + F.sum(s).over(upto)).alias(f"{s}_upto") for s in sides]
    )

    def gap(source: str, kind: str) -> Column:
        own, trained = (F.try_divide(F.col(f"{s}{kind}"), F.col(f"{s}_rows")) for s in (source, "train"))
        return F.abs(own - trained)

    def report(source: str) -> Column:
        n = F.max(f"{source}_rows")
        strange = F.coalesce(F.sum(F.when(F.col("unseen"), F.col(source))), F.lit(0))
        return F.struct(
            F.lit(source).alias("source"),
            n.alias("live_rows"),
            F.when(F.first(is_number), F.max(gap(source, "_upto"))).otherwise(F.sum(gap(source, "")) / 2).alias("distance"),
            F.when(F.max("train_rows") > 0, F.try_divide(strange, n)).alias("unseen_share"),
        )

    per_feature = placed.groupBy("feature").agg(F.array(*[report(s) for s in sources]).alias("reports"))
    found = per_feature.select("feature", F.explode("reports").alias("r")).where("r.live_rows > 0")
    return found.select("r.source", "feature", "r.live_rows", "r.distance", "r.unseen_share")
