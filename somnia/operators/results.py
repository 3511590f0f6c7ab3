"""Reading results back: prediction files, the latest row per key, app-log counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somnia.functions.numbers import truncated_long
from somnia.functions.text import PREDICTION_MARKER, parse_log_name
from somnia.operators.joins import bounded_broadcast

ID_COLUMN = "Person ID"
NAME_COLUMN = "Predicted Disorder Name"


def usable_files(files: DataFrame, required: Sequence[str] = (ID_COLUMN, NAME_COLUMN)) -> DataFrame:
    """Files whose header, split on commas, holds every required column name exactly."""
    cells = F.split(F.col("header"), ",")
    ok = None
    for name in required:
        cond = F.array_contains(cells, name)
        ok = cond if ok is None else ok & cond
    return files.where(ok)


def usable_rows(files: DataFrame, rows: DataFrame, required: Sequence[str] = (ID_COLUMN, NAME_COLUMN)) -> DataFrame:
    """Rows of usable files with the file's ``modified_at``.

    The file list has one row per file; it is broadcast only when its size is
    proven small, otherwise both sides are shuffled on ``file_path``.
    """
    good = usable_files(files, required).select("file_path", "modified_at")
    return rows.join(bounded_broadcast(good), "file_path", "inner")


def coerce_id(col: Column) -> Column:
    """A logged id cell as a long: numeric text truncated toward zero, else -1."""
    return truncated_long(col, missing=-1)


def latest_per_key(df: DataFrame, key: str, order: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """For each key, the row with the largest ``order`` tuple.

    Expressed as ``max(struct(order..., payload...))`` per key: an
    aggregation whose partial step runs in every map task, so a key holding a
    large share of all rows is reduced before the shuffle and never lands
    whole in one task (a ranking window would sort it there).
    """
    packed = F.struct(*[F.col(c).alias(c) for c in order], *[F.col(c).alias(c) for c in payload])
    best = df.groupBy(key).agg(F.max(packed).alias("_best"))
    return best.select(key, *[F.col(f"_best.{c}").alias(c) for c in [*order, *payload]])


def marker_lines(log: DataFrame, marker: str = PREDICTION_MARKER) -> DataFrame:
    """Log lines containing the marker (case-sensitive)."""
    return log.where(F.col("line").contains(marker))


def predicted_names(log: DataFrame, marker: str = PREDICTION_MARKER) -> DataFrame:
    """``(line_id, predicted_name)`` for every marked line."""
    return marker_lines(log, marker).select("line_id", parse_log_name(F.col("line"), marker).alias("predicted_name"))


def name_counts(names: DataFrame) -> DataFrame:
    """Lines per predicted name with the first line id of each; partial aggregation absorbs hot names."""
    return names.groupBy("predicted_name").agg(
        F.count(F.lit(1)).alias("n"), F.min("line_id").alias("first_line_id")
    )
