"""Sets of integers as bitmaps of fixed size, small enough for every task whatever the input.

Each integer has a slot, which others may share. So a bitmap never misses a member, and lets
through a few others; what it lets through must not change a result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a bitmap (8 MB), and those of the parts that Spark's bitmap functions build.
SLOTS = 1 << 26
PART = 1 << 15


def shared_bitmap(df: DataFrame, column: str) -> Broadcast:
    """A bitmap of the integers in a column, for all executors."""
    slot = F.pmod(F.col(column), F.lit(SLOTS))
    parts = df.groupBy((slot / PART).cast("int").alias("part")).agg(F.bitmap_construct_agg(slot % PART).alias("bits"))
    bitmap = np.zeros((SLOTS // PART, PART // 8), np.uint8)
    for row in parts.collect():
        bitmap[row.part] = np.frombuffer(row.bits, np.uint8)
    return df.sparkSession.sparkContext.broadcast(bitmap.ravel())


def marked(bitmap: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Which of the integers may be in the set; all that are in it are."""
    slots = numbers.view(np.int64) % SLOTS
    return bitmap[slots >> 3] >> (slots & 7).astype(np.uint8) & 1 == 1


def may_hold(bitmap: Broadcast, column: str) -> Column:
    """Whether the integers of a column may be in the set, to leave out rows before a join."""
    def held(numbers: pd.Series) -> pd.Series:
        return pd.Series(marked(bitmap.value, numbers.to_numpy()))

    return F.pandas_udf(held, "boolean")(column)
