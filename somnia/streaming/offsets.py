"""Take every record of a stream once, remembering ranges of offsets instead of single ones."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from somnia.operators.messages import decode_messages

# Offsets whose ranges are kept together, and which one task compares.
BLOCK = 1 << 16


def merged_ranges(starts: np.ndarray, stops: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Disjoint, sorted ranges ``[start, stop)`` together with single new offsets, neighbours joined."""
    starts, stops = np.append(starts, offsets), np.append(stops, offsets + 1)
    order = np.argsort(starts)
    starts, stops = starts[order], stops[order]
    apart = starts[1:] > stops[:-1]
    return starts[np.append(True, apart)], stops[np.append(apart, True)]


def first_arrivals(records: DataFrame) -> DataFrame:
    """The records of a stream whose ``(partition, offset)`` has not been seen, however late copies arrive.

    The state holds the ranges of offsets seen, so it grows with the gaps
    between them (and by one range for every ``BLOCK`` offsets), not with the
    records.  ``partition`` and ``offset`` are never null; other columns must be
    text or binary, as integers with nulls would lose digits on the way.
    """
    columns = records.columns

    def unseen(key: tuple[Any, ...], parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        starts, stops = (np.array(ends, np.int64) for ends in (state.get if state.exists else ([], [])))
        for part in parts:
            part = part.drop_duplicates("offset")
            offsets = part["offset"].to_numpy()
            at = np.searchsorted(starts, offsets, side="right") - 1
            new = (at < 0) | (offsets >= np.append(stops, 0)[at])
            if new.any():
                starts, stops = merged_ranges(starts, stops, offsets[new])
                yield part.loc[new, columns]
        state.update((starts.tolist(), stops.tolist()))

    blocks = records.withColumn("_block", F.floor(F.col("offset") / BLOCK)).groupBy("partition", "_block")
    state = "starts array<long>, stops array<long>"
    return blocks.applyInPandasWithState(unseen, records.schema, state, "append", GroupStateTimeout.NoTimeout)


def decoded_stream(topic: DataFrame, deduplicate: bool = True) -> DataFrame:
    """The decoded records of a topic stream, each ``(partition, offset)`` once.

    A Kafka source already delivers every record once per checkpointed query:
    its streams pass ``deduplicate=False`` and keep no state.  A folder of
    archived records can hold copies.
    """
    records = topic.select("partition", "offset", "value")
    return decode_messages(first_arrivals(records) if deduplicate else records)
