"""Groups of rows: those of sorted Arrow batches, and the first few of each group."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Parts of a group that are ranked by themselves before the group is.
BUCKETS = 64


def merged_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Runs of rows with equal keys, from batches sorted by them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        values = list(zip(*(batch.column(k).to_pylist() for k in keys), strict=True))
        begin = 0
        for row, value in enumerate(values):
            if row > begin and value != values[row - 1] or row == 0 and held and value != last:
                if row > begin:
                    held.append(batch.slice(begin, row - begin))
                yield pa.Table.from_batches(held)
                held, begin = [], row
        if values:
            held.append(batch.slice(begin))
            last = values[-1]
    if held:
        yield pa.Table.from_batches(held)


def first_of_groups(df: DataFrame, keys: list[str], order: list[Column], n: int, name: str) -> DataFrame:
    """The first `n` rows of each group, numbered from 1 in the column `name`.

    Each group is ranked in parts first, so that one task never ranks a whole large group.
    """
    part = F.pmod(F.xxhash64(*df.columns), F.lit(BUCKETS))
    for parts in ([part], []):
        df = df.withColumn(name, F.row_number().over(Window.partitionBy(*keys, *parts).orderBy(*order))).filter(F.col(name) <= n)
    return df
