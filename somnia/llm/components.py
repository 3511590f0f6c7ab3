"""Connected components of a link table, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnia.session import stored



def _arcs(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked id to the smallest id it is connected with.

    ``links`` has long columns ``a`` and ``b``; the result has ``id`` and
    ``component``.  Each round points larger neighbours at the smallest one
    (large star), then does the same among smaller neighbours (small star),
    which halves distances, so a chain of n links takes about log n rounds.
    Every round is written to the shared folder.  Self links and repeated
    links do no harm; an empty table gives an empty result.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    state = None
    while True:
        arcs = _arcs(links)
        least = arcs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = arcs.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = stored(large.where("a <> b").distinct(), "links")
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        root = down.groupBy("a").agg(F.min("b").alias("root"))
        small = down.join(root, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).union(root)
        links = stored(small.where("a <> b").distinct(), "links")
        seen = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )
