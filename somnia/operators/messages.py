"""Intake messages: decoding archived topic records, scorability and rejects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somnia.functions.numbers import is_missing_number
from somnia.functions.records import INTAKE_COLUMNS, decode_records
from somnia.spec import HEALTH, RecordSpec

MESSAGE_KEY = ("partition", "offset")


def distinct_records(topic: DataFrame) -> DataFrame:
    """One row per ``(partition, offset)``; archived copies of a record are identical."""
    return topic.dropDuplicates(list(MESSAGE_KEY))


def decode_messages(topic: DataFrame) -> DataFrame:
    """``(partition, offset)`` and the twelve typed intake fields of each record's JSON value."""
    return decode_records(topic, MESSAGE_KEY)


def decode_distinct(topic: DataFrame) -> DataFrame:
    """Decoded records, one per ``(partition, offset)``.

    Archived copies of a record are identical rows, so decoding before
    de-duplicating gives the same rows while the shuffle carries the typed
    fields instead of the raw JSON values (which run to kilobytes), and
    whole-row ``distinct`` runs as a hash aggregation with map-side
    combining.
    """
    return decode_messages(topic).distinct()


def scorable_condition(spec: RecordSpec = HEALTH) -> Column:
    """Every numeric feature present and not NaN."""
    ok = None
    for name in spec.numeric:
        cond = ~is_missing_number(F.col(name))
        ok = cond if ok is None else ok & cond
    return ok


def scorable(decoded: DataFrame, spec: RecordSpec = HEALTH) -> DataFrame:
    return decoded.where(scorable_condition(spec))


def rejects(decoded: DataFrame, spec: RecordSpec = HEALTH) -> DataFrame:
    """Records scoring would drop, with ``reason`` and the ``missing`` numeric features.

    ``reason`` is 'unparsable' when every decoded field is null, else
    'incomplete'.
    """
    all_null = None
    for name in INTAKE_COLUMNS:
        cond = F.col(name).isNull()
        all_null = cond if all_null is None else all_null & cond
    missing = F.array_compact(
        F.array(*[F.when(is_missing_number(F.col(n)), F.lit(n)) for n in spec.numeric])
    )
    return decoded.where(~scorable_condition(spec)).select(
        *MESSAGE_KEY,
        F.when(all_null, F.lit("unparsable")).otherwise(F.lit("incomplete")).alias("reason"),
        missing.alias("missing"),
    )
