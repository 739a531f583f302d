"""Exact aggregation and rounding.

Floating-point sums depend on the order rows are added in, which a shuffle does
not fix, so means rounded for display can flip on a tie. The analyses therefore
sum measures as decimals (exact and order-independent) and round a ratio
``N / D`` half away from zero with integer arithmetic only:

    round(N / D, d) = sign(N) * floor((2 * |N| * 10^d + D) / (2 * D)) / 10^d

with ``N`` first scaled to an integer. The same formula gives the same digits in
any SQL engine.

Values that the decimal type can't hold exactly (more than four decimals, very large,
infinite) are added up beside it as doubles, so a total is a pair and nothing is lost.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal places kept for every measure before summing. Observation measures carry
# at most two decimals; four leave room while each value stays a 64-bit decimal.
MEASURE_SCALE = 4
MEASURE_TYPE = f"decimal(18,{MEASURE_SCALE})"
_WIDE = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_present(c: Column | str) -> Column:
    """Neither NULL nor NaN."""
    v = _col(c)
    return v.isNotNull() & ~F.isnan(v)


def zero_if_missing(c: Column | str) -> Column:
    """NULL or NaN become 0.0."""
    v = _col(c)
    return F.when(is_present(v), v).otherwise(F.lit(0.0))


def _exact(v: Column) -> Column:
    """The value as a decimal, or NULL where that would change it."""
    d = v.try_cast(MEASURE_TYPE)
    return F.when(is_present(v) & (d.cast("double") == v), d)


def total_of(c: Column | str) -> Column:
    """Aggregate: the sum of a double column as ``exact`` (decimal) and ``rest`` (double).

    NULL and NaN add nothing.
    """
    v = _col(c)
    rest = F.when(is_present(v) & _exact(v).isNull(), v).otherwise(F.lit(0.0))
    zero = F.lit(0).cast(MEASURE_TYPE)
    return F.struct(F.sum(F.coalesce(_exact(v), zero)).alias("exact"), F.sum(rest).alias("rest"))


def add_totals(c: Column | str) -> Column:
    """Aggregate: the sum of totals."""
    t = _col(c)
    return F.struct(F.sum(t.exact).cast("decimal(28,4)").alias("exact"), F.sum(t.rest).alias("rest"))


def count_present(c: Column | str) -> Column:
    """Aggregate: how many values are neither NULL nor NaN."""
    return F.count(F.when(is_present(c), F.lit(1)))


def total_value(total: Column | str) -> Column:
    """A total as one double."""
    t = _col(total)
    return t.exact.cast("double") + t.rest


def mean_key(total: Column | str, count: Column | str) -> Column:
    """A mean to order and compare by: equal means have equal keys. NULL without values.

    The quotient of doubles can differ for equal means, so exact totals are divided as
    decimals first.
    """
    t, n = _col(total), _col(count)
    quotient = F.when(t.rest == 0, t.exact.try_cast("decimal(38,18)") / n.cast("decimal(20,0)"))
    mean = F.coalesce(quotient.cast("double"), total_value(t) / n)
    return F.when(n > 0, F.struct(mean.alias("mean"), quotient.alias("exact")))


def _scaled_integer(total: Column, scale: int) -> Column:
    return (total * F.lit(10**scale)).cast(_WIDE)


def _floor_div(num: Column, den: Column) -> Column:
    """Exact floor division of non-negative integral decimals, as BIGINT."""
    return ((num - num % den) / den).cast("bigint")


def _finish(n_negative: Column, q: Column, digits: int) -> Column:
    signed = F.when(n_negative, -q).otherwise(q)
    return signed if digits == 0 else signed / F.lit(float(10**digits))


def round_ratio(total: Column | str, count: Column | str, digits: int,
                scale: int = MEASURE_SCALE) -> Column:
    """``total / count`` rounded half away from zero to ``digits`` places.

    ``total`` is an exact decimal with at most ``scale`` places and ``count`` an
    integer. NULL when ``count`` is 0 or NULL. BIGINT for ``digits == 0``,
    DOUBLE otherwise.
    """
    n = _scaled_integer(_col(total), scale)
    d = (_col(count).cast(_WIDE) * F.lit(10**scale)).cast(_WIDE)
    num = (F.lit(2) * F.abs(n) * F.lit(10**digits) + d).cast(_WIDE)
    den = (F.lit(2) * d).cast(_WIDE)
    return F.when(_col(count) > 0, _finish(n < 0, _floor_div(num, den), digits))


def round_total(total: Column | str, count: Column | str, digits: int) -> Column:
    """``total / count`` of a pair from ``total_of``, rounded as ``round_ratio`` does.

    With whole digits, a mean beyond the range of BIGINT is NULL.
    """
    t, n = _col(total), _col(count)
    mean = total_value(t) / n
    rounded = F.signum(mean) * F.floor(F.abs(mean) * 10**digits + 0.5).cast("double") / 10**digits
    rounded = F.when(F.abs(mean) < 1e15 / 10**digits, rounded).otherwise(mean)
    if digits == 0:
        rounded = rounded.try_cast("bigint")
    return F.when(t.rest == 0, round_ratio(t.exact, n, digits)).otherwise(F.when(n > 0, rounded))


def round_quotient(numerator: Column | str, denominator: Column | str, digits: int,
                   scale: int = MEASURE_SCALE) -> Column:
    """``numerator / denominator`` of two exact decimals, rounded half away from zero.

    Both carry ``scale`` places, so the scale cancels. NULL when the denominator
    is 0 or NULL.
    """
    n = _scaled_integer(_col(numerator), scale)
    d = _scaled_integer(_col(denominator), scale)
    num = (F.lit(2) * F.abs(n) * F.lit(10**digits) + F.abs(d)).cast(_WIDE)
    den = (F.lit(2) * F.abs(d)).cast(_WIDE)
    negative = (n != 0) & ((n < 0) != (d < 0))
    return F.when(d != 0, _finish(negative, _floor_div(num, den), digits))


def round_count_share(part: Column | str, whole: Column | str, digits: int) -> Column:
    """``100 * part / whole`` for two counts, rounded half away from zero; 0 if whole is 0."""
    p = _col(part).cast(_WIDE) * F.lit(100)
    w = _col(whole).cast(_WIDE)
    num = (F.lit(2) * p * F.lit(10**digits) + w).cast(_WIDE)
    den = (F.lit(2) * w).cast(_WIDE)
    share = _finish(F.lit(False), _floor_div(num, den), digits)
    return F.when(_col(whole) > 0, share).otherwise(F.lit(0.0))
