"""Feature stages: category indices, assembly, standard and min-max scaling.

Every stage is a fitted Spark ML transformer, so a model and its feature
stages are saved, loaded and applied as one ``PipelineModel``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, StandardScaler, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from somnia.spec import HEALTH, RecordSpec

FEATURES = "features"
SCALED = "scaled_features"


def category_frequency_index(train: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Index each column's non-null values by descending train-row count, ties by value.

    Output ``(column_name, value, n, idx)``.  The columns are stacked into one
    ``(column_name, value)`` stream so a single aggregation serves them all;
    the ranking window runs over distinct values only.  String order is
    Spark's binary (code point) order.
    """
    stacked = train.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                    for c in columns
                ]
            )
        ).alias("cv")
    ).select("cv.column_name", "cv.value")
    counts = stacked.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("value").asc())
    return counts.withColumn("idx", (F.row_number().over(w) - 1).cast("int"))


def category_labels(index: DataFrame, columns: Sequence[str]) -> list[list[str]]:
    """The fitted values of each column in index order (the model's parameters)."""
    rows = index.select("column_name", "value", "idx").collect()
    by_col: dict[str, list[tuple[int, str]]] = {c: [] for c in columns}
    for r in rows:
        by_col[r["column_name"]].append((r["idx"], r["value"]))
    return [[v for _, v in sorted(by_col[c])] for c in columns]


def category_indexer(index: DataFrame, spec: RecordSpec = HEALTH) -> PipelineModel:
    """Fitted category indices as one transformer; unseen and null values get ``len(values)``.

    One ``StringIndexerModel`` per column: a multi-column model gives every
    column the unseen index of its first column, which is wrong whenever the
    columns have different numbers of values.
    """
    cols = list(spec.categorical)
    labels = category_labels(index, cols)
    return PipelineModel(
        stages=[
            StringIndexerModel.from_labels(
                values, inputCol=c, outputCol=spec.index_column(c), handleInvalid="keep"
            )
            for c, values in zip(cols, labels)
        ]
    )


def feature_columns(spec: RecordSpec = HEALTH) -> list[str]:
    """The model's fixed feature order: numeric features, then category indices."""
    return list(spec.numeric) + [spec.index_column(c) for c in spec.categorical]


def assembler(columns: Sequence[str], output: str = FEATURES) -> VectorAssembler:
    """Assemble columns into a vector; rows with a null or NaN input are skipped."""
    return VectorAssembler(inputCols=list(columns), outputCol=output, handleInvalid="skip")


def fit_standard_scaler(train: DataFrame, input_col: str = FEATURES, output: str = SCALED):
    """Centre and scale by the train mean and sample standard deviation; a constant feature gives 0."""
    return StandardScaler(inputCol=input_col, outputCol=output, withMean=True, withStd=True).fit(train)


def fit_minmax_stage(
    train: DataFrame,
    columns: Sequence[str],
    prefix: str = "m_",
    clamp_low: bool = False,
) -> SQLTransformer:
    """Min-max scaling fitted on train rows, as a saveable SQL stage.

    ``m = (x - lo) / (hi - lo)``, and 0 for a constant feature; values outside
    the train range are not clipped, except that ``clamp_low`` raises values
    below 0 to 0 (for models that need non-negative inputs).  The fit is one
    aggregation returning 2 numbers per feature.
    """
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.min(F.col(c).cast("double")).alias(f"lo{i}"), F.max(F.col(c).cast("double")).alias(f"hi{i}")]
    row = train.agg(*aggs).collect()[0]
    parts = []
    for i, c in enumerate(columns):
        lo, hi = row[f"lo{i}"], row[f"hi{i}"]
        if lo is None or hi is None or hi == lo:
            expr = "CAST(0.0 AS DOUBLE)"
        else:
            expr = f"(CAST(`{c}` AS DOUBLE) - {_double(lo)}) / {_double(hi - lo)}"
        if clamp_low:
            expr = f"GREATEST({expr}, CAST(0.0 AS DOUBLE))"
        parts.append(f"{expr} AS `{prefix}{c}`")
    return SQLTransformer(statement=f"SELECT *, {', '.join(parts)} FROM __THIS__")


def _double(x: float) -> str:
    """An exact SQL double literal."""
    return f"CAST('{float(x)!r}' AS DOUBLE)"


def vector_columns(df: DataFrame, vector: str, names: Sequence[str]) -> list:
    """One double column per vector slot, named ``names``; no collect."""
    arr = vector_to_array(F.col(vector))
    return [F.get(arr, i).alias(n) for i, n in enumerate(names)]


def feature_stages(
    train: DataFrame,
    index: DataFrame,
    scaling: str = "standard",
    spec: RecordSpec = HEALTH,
) -> tuple[list[Transformer], str]:
    """Fitted feature stages on ``train`` and the name of the model input column.

    ``scaling`` is ``"standard"``, ``"minmax"``, ``"minmax_clamped"`` or ``"none"``.
    """
    indexer = category_indexer(index, spec)
    cols = feature_columns(spec)
    if scaling == "standard":
        asm = assembler(cols)
        prepared = asm.transform(indexer.transform(train))
        return [indexer, asm, fit_standard_scaler(prepared)], SCALED
    if scaling in ("minmax", "minmax_clamped"):
        indexed = indexer.transform(train)
        mm = fit_minmax_stage(indexed, cols, clamp_low=scaling == "minmax_clamped")
        asm = assembler([f"m_{c}" for c in cols], output=SCALED)
        return [indexer, mm, asm], SCALED
    if scaling == "none":
        return [indexer, assembler(cols)], FEATURES
    raise ValueError(f"unknown scaling {scaling!r}")
