"""Seeded hashes that give the same value on every engine and partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash32(seed: int | str, text: Column) -> Column:
    """First 8 hex digits of MD5('<seed>:' || text), read as an unsigned 32-bit integer."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), text.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def share_threshold(weight: float) -> int:
    """The hash cut for a share ``weight`` of the 32-bit range, rounded down."""
    return int(weight * 2**32)
