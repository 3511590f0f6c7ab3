"""Even samples, and totals of fixed-length arrays over a whole table."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BLOCK = 1 << 14


def spread_sample(df: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows, spread evenly by a hash of a unique ``key``; all rows of a smaller table.

    Every task picks its own rows, so none has to hold the whole sample.
    """
    df = df.where(F.col(key).isNotNull())
    n = df.count()
    return df if n <= most else df.where(F.pmod(F.xxhash64(key), F.lit(n)) < most)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def array_total(df: DataFrame, count: Callable[[Iterable[pa.RecordBatch]], np.ndarray], length: int) -> np.ndarray:
    """Sum over all tasks of the fixed-length array that ``count`` makes of a task's rows.

    The arrays are cut into blocks that are added up on the executors; the
    driver receives ``length`` numbers, whatever the size of the input.
    """

    def blocks(batches):
        total = count(batches)
        at = [i for i in range(0, length, _BLOCK) if total[i : i + _BLOCK].any()]
        cells = [total[i : i + _BLOCK].astype(np.float32).tobytes() for i in at]
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(cells, pa.binary())], ["at", "cells"])

    def add(key: tuple[Any, ...], group: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(min(_BLOCK, length - int(key[0])), np.float64)
        for part in group:
            for cells in part["cells"]:
                total += np.frombuffer(cells, np.float32)
        yield pd.DataFrame({"at": [key[0]], "cells": [total.tobytes()]})

    out = np.zeros(length)
    sums = df.mapInArrow(blocks, "at int, cells binary").groupBy("at").applyInPandas(add, "at int, cells binary")
    for row in sums.collect():
        part = np.frombuffer(bytes(row["cells"]), np.float64)
        out[row["at"] : row["at"] + len(part)] = part
    return out
