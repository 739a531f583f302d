"""Merging deliveries as they land.

Each micro-batch of newly landed observation files is merged into the
versioned table with ``apply_delivery``, using the micro-batch id as the
version. The stream's checkpoint records which files each batch took; after a
stop, the restarted query re-runs the unfinished batch, which rewrites the same
version, so no delivery is lost or applied twice (and applying one twice would
change nothing anyway, since the merge keeps the latest load).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pluvio.operators.deliveries import apply_delivery
from pluvio.streaming.summaries import observation_stream


def start_delivery_merge(spark: SparkSession, landing: str, table: str, quarantine: str,
                         checkpoint: str, files_per_batch: int | None = None,
                         name: str | None = None) -> StreamingQuery:
    """Merge every delivery landing in ``landing`` into the table at ``table``."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        apply_delivery(batch.sparkSession, batch, table, quarantine, batch_id)

    w = observation_stream(spark, landing, files_per_batch).writeStream.option(
        "checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    return w.foreachBatch(merge_batch).start()
