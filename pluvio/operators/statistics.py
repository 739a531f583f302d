"""Summary statistics: count, mean, sample deviation, minimum and maximum.

Moments are accumulated as exact decimals (values and their squares), so the
result does not depend on how rows are partitioned:

    mean = S1 / n
    var  = (n * S2 - S1^2) / (n * (n - 1))

For row counts where those products no longer fit, the variance is
(S2 - S1 * mean) / (n - 1) with the mean as a decimal. Values that a decimal
can't hold exactly are accumulated beside the others as doubles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.functions.numbers import MEASURE_SCALE, MEASURE_TYPE, is_present

_SQ_TYPE = f"decimal(38,{2 * MEASURE_SCALE})"
# Larger values are accumulated as doubles, so that sums of squares fit.
_LARGEST_EXACT = 1e9


def _moment_aggs(name: str, value: Column) -> list[Column]:
    present = is_present(value)
    d = value.try_cast(MEASURE_TYPE)
    exact = present & (d.cast("double") == value) & (F.abs(value) <= _LARGEST_EXACT)
    v = F.when(exact, d).otherwise(F.lit(0).cast(MEASURE_TYPE))
    rest = F.when(present & ~F.coalesce(exact, F.lit(False)), value).otherwise(F.lit(0.0))
    return [
        F.count(F.when(present, F.lit(1))).alias(f"{name}__n"),
        F.sum(v).alias(f"{name}__s1"),
        F.sum((v * v).cast(_SQ_TYPE)).alias(f"{name}__s2"),
        F.sum(rest).alias(f"{name}__r1"),
        F.sum(rest * rest).alias(f"{name}__r2"),
        F.min(F.when(present, value)).alias(f"{name}__min"),
        F.max(F.when(present, value)).alias(f"{name}__max"),
    ]


def sample_variance(n: Column, s1: Column, s2: Column) -> Column:
    """Variance of ``n`` values from their exact sum and sum of squares."""
    s1_int = (s1 * F.lit(10**MEASURE_SCALE)).cast("decimal(38,0)")
    s2_int = (s2 * F.lit(10 ** (2 * MEASURE_SCALE))).try_cast("decimal(38,0)")
    n_dec = n.cast("decimal(20,0)")
    small = F.try_subtract(F.try_multiply(n_dec, s2_int), F.try_multiply(s1_int, s1_int)).cast("double") / (
        n.cast("double") * (n - 1).cast("double") * F.lit(10.0 ** (2 * MEASURE_SCALE)))
    mean = (s1 / n_dec).cast("decimal(26,12)")
    large = (s2 - s1 * mean).cast("double") / (n - 1).cast("double")
    return F.when(n > 1, F.coalesce(small, large))


def _finish(name: str) -> Column:
    n, s1, s2, r1, r2 = (F.col(f"{name}__{part}") for part in ("n", "s1", "s2", "r1", "r2"))
    total, squares = s1.cast("double") + r1, s2.cast("double") + r2
    rough = F.when(n > 1, (squares - total * total / n) / (n - 1))
    var = F.when(r2 == 0, sample_variance(n, s1, s2)).otherwise(rough)
    return F.struct(
        F.lit(name).alias("column_name"),
        n.cast("bigint").alias("count"),
        F.when(n > 0, total / n).alias("mean"),
        F.sqrt(F.greatest(var, F.lit(0.0))).alias("stddev"),
        F.col(f"{name}__min").alias("min"),
        F.col(f"{name}__max").alias("max"),
    )


def describe_columns(df: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per ``(column_name, source_column)``: count, mean, stddev, min, max.

    NULL and NaN values are skipped. The deviation is the sample deviation, NULL
    for fewer than two values. One aggregation pass over ``df`` computes every
    column; the per-column rows are unpacked from that single result row.
    """
    aggs = [a for name, src in columns for a in _moment_aggs(name, F.col(src))]
    one = df.agg(*aggs)
    stats = F.array(*[_finish(name) for name, _ in columns])
    return one.select(F.inline(stats))
