"""Joining observations to their stations.

The station table grows with the network, so it is broadcast only when the
optimizer's size estimate says it fits. Beyond that the aggregations first
collapse observations to one row per station and group (map-side partial
aggregation), join those few rows with a shuffle join, and merge the partial
results per district. Either way a hot station never meets a skewed join
partition: it is reduced before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.functions.numbers import add_totals

# Largest estimated size, in bytes, of a side that may be broadcast.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
BROADCAST_CONF = "pluvio.broadcast.maxBytes"


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of a plan, without running it."""
    try:
        size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        return int(size if isinstance(size, int) else size.toString())
    except Exception:
        return None


def broadcast_limit(df: DataFrame) -> int:
    value = df.sparkSession.conf.get(BROADCAST_CONF, None)
    return int(value) if value is not None else DEFAULT_BROADCAST_BYTES


def fits_broadcast(df: DataFrame, limit: int | None = None) -> bool:
    """True when the estimated size is known and within the limit."""
    size = estimated_bytes(df)
    cap = broadcast_limit(df) if limit is None else limit
    return size is not None and size <= cap


def broadcast_if_small(df: DataFrame, limit: int | None = None) -> DataFrame:
    """Mark a side for broadcast when its checked size allows it."""
    return F.broadcast(df) if fits_broadcast(df, limit) else df


def station_names(loc: DataFrame, name_col: str = "city_name") -> DataFrame:
    """``(location_id, city_name)``, one row per listing.

    A station listed twice keeps both listings, so its rows count once under
    each listed name, as an inner join does.
    """
    return loc.select("location_id", name_col)


def rollup_by_district(
    facts: DataFrame,
    loc: DataFrame,
    keys: Sequence[str],
    partials: Sequence[tuple[str, Column, str]],
    name_col: str = "city_name",
) -> DataFrame:
    """Aggregate observation rows per (district, *keys).

    ``partials`` lists ``(name, aggregate, merge)`` where ``merge`` is ``sum``,
    ``max``, ``min`` or ``total`` and says how partial results combine (counts merge by
    sum). ``facts`` must carry ``location_id`` and the ``keys``.
    """
    dim = station_names(loc, name_col)
    if fits_broadcast(dim):
        joined = facts.join(F.broadcast(dim), "location_id", "inner")
        return joined.groupBy(name_col, *keys).agg(*[agg.alias(n) for n, agg, _ in partials])
    merges = {"sum": F.sum, "max": F.max, "min": F.min, "total": add_totals}
    per_station = facts.groupBy("location_id", *keys).agg(
        *[agg.alias(n) for n, agg, _ in partials]
    )
    joined = per_station.join(dim, "location_id", "inner")
    return joined.groupBy(name_col, *keys).agg(
        *[merges[m](F.col(n)).alias(n) for n, _, m in partials]
    )
