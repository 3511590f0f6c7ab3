"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a lookup side may have to be broadcast: the lookup
# sides here (label dictionaries, prediction file lists) run to about 100
# bytes a row, so at most about 25 MB is copied to every executor.
BROADCAST_ROW_LIMIT = 250_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only when the side provably has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  A larger side is left to
    the planner (sort-merge join, with adaptive execution free to switch at
    run time), so a lookup table that grows with the data never floods the
    executors' memory.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
