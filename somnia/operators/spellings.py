"""Unite spellings of one value that differ only in case or white space."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somnia.functions.text import WHITESPACE_CLASS, strip_whitespace
from somnia.operators.joins import bounded_broadcast


def spelling_key(col: Column) -> Column:
    """What all spellings of a value share: one space between words, none around them, lower case."""
    return F.lower(F.regexp_replace(strip_whitespace(col), f"{WHITESPACE_CLASS}+", " "))


def spelling_changes(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value, replacement, n)`` for every text that ``replace_spellings`` changes.

    A value's replacement is its most frequent spelling, ties going to the
    first in code-point order; a blank text has none.  ``n`` counts its rows.
    All columns are counted in one pass, and only distinct texts are shuffled.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    counts = rows.select(F.inline(cells)).where("value is not null").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    spelling = F.struct((-F.col("n")).alias("rank"), "value")
    values = counts.groupBy("column_name", spelling_key(F.col("value")).alias("key")).agg(
        F.min(spelling)["value"].alias("usual"), F.collect_list(F.struct("value", "n")).alias("spellings")
    )
    found = values.select("column_name", F.when(F.col("key") != "", F.col("usual")).alias("replacement"), F.inline("spellings"))
    return found.where("not value <=> replacement").select("column_name", "value", "replacement", "n")


def replace_spellings(rows: DataFrame, changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``rows`` with the ``changes`` made, and ``changed``: the names of the columns whose cell was replaced.

    Only texts that change are looked up, so the joined side stays small
    however many values a column has.
    """
    names, out = rows.columns, rows
    for c in columns:
        found = changes.where(F.col("column_name") == c).select(
            F.col("value").alias(c), F.struct("replacement").alias(f"_new_{c}")
        )
        out = out.join(bounded_broadcast(found), c, "left")
    new = {c: F.col(f"_new_{c}") for c in columns}
    cells = [F.when(new[c].isNull(), F.col(c)).otherwise(new[c]["replacement"]).alias(c) if c in new else F.col(c) for c in names]
    changed = F.array_compact(F.array(*[F.when(new[c].isNotNull(), F.lit(c)) for c in columns]))
    return out.select(*cells, changed.alias("changed"))
