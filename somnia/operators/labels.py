"""Label operators: missing tokens, first-seen dictionaries, fixed codes, trainable rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from somnia.functions.labels import PANDAS_MISSING_TOKENS, encode_label, null_tokens
from somnia.functions.numbers import is_missing_number
from somnia.operators.joins import bounded_broadcast
from somnia.spec import HEALTH, RecordSpec


def with_null_tokens(df: DataFrame, col: str, tokens: Iterable[str] = PANDAS_MISSING_TOKENS) -> DataFrame:
    """Replace the missing-value tokens of one column by null."""
    return df.withColumn(col, null_tokens(F.col(col), tokens))


def distinct_first_seen(df: DataFrame, col: str, order: str) -> DataFrame:
    """Distinct values of ``col`` (null included) with the smallest ``order`` carrying each.

    One partial/final hash aggregation; a value shared by a third of all rows
    is pre-aggregated per map task, so no task receives the hot group whole.
    """
    return df.groupBy(F.col(col).alias("value")).agg(F.min(order).alias("first_seen"))


def first_seen_dictionary(df: DataFrame, col: str, order: str) -> DataFrame:
    """Number the distinct values of ``col`` from 0 by first appearance: (value, first_seen, code).

    The ranking window runs over the distinct values only (one row per class),
    never over input rows.
    """
    firsts = distinct_first_seen(df, col, order)
    w = Window.orderBy("first_seen", F.col("value").asc_nulls_first())
    return firsts.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def apply_dictionary(df: DataFrame, col: str, dictionary: DataFrame, out: str = "code") -> DataFrame:
    """Attach each row's dictionary code; a null value matches the dictionary's null entry.

    The dictionary is broadcast when its size is proven small, else joined
    by a shuffle.
    """
    d = bounded_broadcast(dictionary.select(F.col("value").alias("_dict_value"), F.col("code").alias(out)))
    joined = df.join(d, F.col(col).eqNullSafe(F.col("_dict_value")), "left")
    return joined.drop("_dict_value")


def encode_labels_first_seen(df: DataFrame, spec: RecordSpec = HEALTH) -> DataFrame:
    """The survey with missing-token labels nulled and ``<label>_index`` coded by first appearance."""
    label, key = spec.label, spec.key
    cleaned = with_null_tokens(df, label)
    dictionary = first_seen_dictionary(cleaned, label, key)
    coded = apply_dictionary(cleaned, label, dictionary, out=f"{label}_index")
    return coded.select(*df.columns, f"{label}_index")


def distinct_subjects(df: DataFrame, spec: RecordSpec = HEALTH) -> DataFrame:
    """One row per key, for tables whose rows sharing a key are identical copies.

    Whole-row ``distinct`` gives the same rows as de-duplicating on the key
    and runs as a hash aggregation with map-side combining.
    """
    return df.distinct()


def trainable_rows(survey: DataFrame, spec: RecordSpec = HEALTH) -> DataFrame:
    """Subjects fit for training: a known label code and every numeric feature present.

    Output: key, numeric features, categorical features as stored, and
    ``label``, the fixed code.  Filters run before the de-duplicating shuffle.
    """
    code = encode_label(F.col(spec.label), spec.label_codes)
    ok = code != -1
    for name in spec.numeric:
        ok = ok & ~is_missing_number(F.col(name))
    kept = survey.where(ok).select(
        spec.key, *spec.numeric, *spec.categorical, code.alias("label")
    )
    return distinct_subjects(kept, spec)


def pandas_token_two_class_rows(survey: DataFrame, spec: RecordSpec = HEALTH) -> DataFrame:
    """The rows a pandas-then-Spark pipeline trains on: missing tokens nulled, null
    labels dropped, unknown codes dropped.  Because the text ``None`` reads as
    missing, the healthy class disappears and only apnea and insomnia remain."""
    label = null_tokens(F.col(spec.label))
    code = encode_label(label, spec.label_codes)
    return (
        survey.select(spec.key, label.alias(spec.label), code.alias("label"))
        .where(F.col(spec.label).isNotNull() & (F.col("label") != -1))
    )
