"""Point-in-time lookups: for each lookup row, the latest event of its key known at its time.

``latest_as_of`` answers "what was this key's latest event at time t" for
every lookup row at once, without pairing lookups with events: a key that
holds a third of all lookups and events is never joined with itself
pair by pair, and never lands whole in one task.

Time is cut into buckets of ``bucket_seconds``.  The answer for a lookup at
time t in bucket b is the larger of

* the best event of the key in buckets before b: per ``(key, bucket)`` best
  events are a partial/final aggregation, carried forward by a window over
  one key's buckets (at most span / bucket width rows per key, whatever the
  data volume), and
* the best event of the key in bucket b at or before t: one window over the
  ``(key, bucket)`` group, ordered by time with events before lookups at
  equal times, keeps the running best event for each lookup row.

A hot key is thus split across its time buckets; the bucket width bounds the
largest group a task sorts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BEST = "_best"
_BEFORE = "_before"
_WITHIN = "_within"
_BUCKET = "_bucket"


def time_bucket(ts: Column, bucket_seconds: int) -> Column:
    """Whole ``bucket_seconds`` intervals since the epoch; monotone in ``ts``."""
    return F.floor(F.unix_seconds(ts.cast("timestamp")) / F.lit(bucket_seconds)).cast("long")


def latest_as_of(
    lookups: DataFrame,
    events: DataFrame,
    key: str,
    at: str,
    event_time: str,
    order: Sequence[str],
    payload: Sequence[str],
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Every lookup row with its key's event of largest ``order`` among events at or before ``at``.

    ``lookups`` has columns ``key`` and ``at``; ``events`` has ``key``,
    ``event_time``, ``order`` and ``payload``.  An event whose time equals
    the lookup's counts as known.  Output: the lookup's columns, then
    ``order`` and ``payload`` columns of the chosen event, null when the key
    had no event by then (or the key or time is null).  Event columns must
    not share names with lookup columns.
    """
    fields = [*order, *payload]
    clash = set(fields) & set(lookups.columns)
    if clash:
        raise ValueError(f"event columns clash with lookup columns: {sorted(clash)}")
    packed = F.struct(*[F.col(c).alias(c) for c in fields])
    ev = events.where(F.col(key).isNotNull() & F.col(event_time).isNotNull()).select(
        F.col(key).alias("_k"),
        time_bucket(F.col(event_time), bucket_seconds).alias(_BUCKET),
        F.col(event_time).cast("timestamp").alias("_t"),
        packed.alias("_ev"),
    )
    # The largest event of each instant is all a lookup can see of it, however
    # many rows a busy key logs at once.
    ev = ev.groupBy("_k", _BUCKET, "_t").agg(F.max("_ev").alias("_ev"))
    all_lk = lookups.select(
        F.col(key).alias("_k"),
        time_bucket(F.col(at), bucket_seconds).alias(_BUCKET),
        F.col(at).cast("timestamp").alias("_t"),
        F.struct(*[F.col(c) for c in lookups.columns]).alias("_lookup"),
    )
    # Lookups without a key or time get no event and skip the windows, so
    # they never gather in one null group.
    answerable = F.col("_k").isNotNull() & F.col("_t").isNotNull()
    lk = all_lk.where(answerable)
    unanswerable = all_lk.where(~answerable).select(
        *[F.col(f"_lookup.{c}").alias(c) for c in lookups.columns],
        *[F.lit(None).cast(ev.schema["_ev"].dataType[c].dataType).alias(c) for c in fields],
    )

    # Best event of each earlier bucket, carried forward over one key's buckets.
    per_bucket = ev.groupBy("_k", _BUCKET).agg(F.max("_ev").alias(_BEST))
    asked = lk.select("_k", _BUCKET).distinct().withColumn(
        _BEST, F.lit(None).cast(per_bucket.schema[_BEST].dataType)
    )
    buckets = per_bucket.unionByName(asked).groupBy("_k", _BUCKET).agg(F.max(_BEST).alias(_BEST))
    earlier = Window.partitionBy("_k").orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    before = buckets.select("_k", _BUCKET, F.max(_BEST).over(earlier).alias(_BEFORE))

    # Best event of the lookup's own bucket up to its time: events sort before
    # lookups at equal times, so an event at exactly ``at`` is included.
    no_lookup = F.lit(None).cast(lk.schema["_lookup"].dataType)
    no_event = F.lit(None).cast(ev.schema["_ev"].dataType)
    stream = ev.select("_k", _BUCKET, "_t", F.lit(0).alias("_kind"), "_ev", no_lookup.alias("_lookup")).unionByName(
        lk.select("_k", _BUCKET, "_t", F.lit(1).alias("_kind"), no_event.alias("_ev"), "_lookup")
    )
    so_far = (
        Window.partitionBy("_k", _BUCKET)
        .orderBy("_t", "_kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    within = stream.select("_k", _BUCKET, "_t", "_kind", "_lookup", F.max("_ev").over(so_far).alias(_WITHIN)).where(
        F.col("_kind") == 1
    )

    joined = within.join(before, ["_k", _BUCKET], "left")
    best = F.greatest(F.col(_WITHIN), F.col(_BEFORE))
    answered = joined.select(
        *[F.col(f"_lookup.{c}").alias(c) for c in lookups.columns],
        *[best.getField(c).alias(c) for c in fields],
    )
    return answered.unionByName(unanswerable)
