"""Label coding: missing-value tokens, fixed codes, display names."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The texts pandas' CSV reader treats as missing by default (its ``na_values``),
# matched exactly, case-sensitively and without trimming.
PANDAS_MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def null_tokens(col: Column, tokens: Iterable[str] = PANDAS_MISSING_TOKENS) -> Column:
    """The text, or null where it is null or exactly one of ``tokens``."""
    return F.when(col.isin(list(tokens)), F.lit(None).cast("string")).otherwise(col)


def encode_label(col: Column, codes: Iterable[tuple[int, str]], other: int = -1) -> Column:
    """Exact-match code of a label text; null and unlisted texts get ``other``."""
    expr = None
    for code, text in codes:
        expr = (F.when if expr is None else expr.when)(col == F.lit(text), F.lit(code))
    return expr.otherwise(F.lit(other)).cast("int")


def decode_label(code: Column, names: Iterable[tuple[int, str]], unknown: str = "Unknown") -> Column:
    """Display name of an integer code; null and unlisted codes get ``unknown``."""
    expr = None
    for value, name in names:
        expr = (F.when if expr is None else expr.when)(code == F.lit(value), F.lit(name))
    return expr.otherwise(F.lit(unknown))
