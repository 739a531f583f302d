"""What each document filter removes, and how much of that others would have removed anyway.

Documents arrive as a stream of files. Each gets a mask of the filters that it fails; counters
of documents by source and mask then answer every question about any order of the filters.
One filter depends on other documents: a text fails if a smaller doc_id has the same. So the
stream keeps each text's smallest doc_id as state. When a smaller one arrives, the document
counted before is taken back from its counter and counted again as a copy.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import permutations

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.window import Window

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 2
SYMBOLS = r"[#$%&*|]"
#: One letter for each filter: short, repetitive, shouting, symbols, copy of a smaller doc_id's text.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")

COUNTED = ["part", "mask", "good", "toxic"]
COUNTERS = "part string, mask int, good int, toxic int, n long"
DOCUMENT = "bucket int, text_key string, doc_id long, copy boolean, " + COUNTERS


def failed_filters(text: Column) -> Column:
    """Bit mask of the filters that a text fails by itself."""
    words = F.filter(F.split(text, r"[ \t-\r]+"), lambda w: w != "")
    fails = [
        F.size(words) < MIN_WORDS,
        100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
        100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > MAX_CAPITAL_PERCENT * F.length(text),
        F.regexp_like(text, F.lit(SYMBOLS)),
    ]
    return reduce(Column.__add__, [F.when(fail, 1 << k).otherwise(0) for k, fail in enumerate(fails)])


def _first_of_equals(rows: pd.DataFrame) -> pd.Series:
    """Which rows hold their text's smallest doc_id."""
    known = rows["doc_id"].where(~rows["copy"], rows["doc_id"].max())
    return ~rows["copy"] & (rows["doc_id"] == known.groupby(rows["text_key"]).transform("min"))


def _combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds up copies within a batch, so that a text with very many copies shuffles few rows."""
    for rows in batches:
        first = _first_of_equals(rows)
        rows = rows.assign(copy=~first, doc_id=rows["doc_id"].where(first, 0))
        yield rows.groupby([c for c in rows if c != "n"], as_index=False, sort=False)["n"].sum()[list(rows)]


def _update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Counter changes from new documents of a bucket; the state holds its texts' first documents."""
    new = pd.concat(batches).drop(columns="bucket")
    counted = new.iloc[:0]
    if state.exists:
        with pa.ipc.open_stream(state.get[0]) as held:
            counted = held.read_pandas()
    rows = pd.concat([counted, new], ignore_index=True)
    first, arrived = _first_of_equals(rows), rows.index >= len(counted)
    schema = pa.schema([(c, {"n": pa.int64(), "doc_id": pa.int64(), "copy": pa.bool_(), "text_key": pa.string(), "part": pa.string()}.get(c, pa.int32()))
                        for c in new])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, schema) as held:
        held.write_table(pa.Table.from_pandas(rows[first], schema, preserve_index=False))
    state.update((sink.getvalue().to_pybytes(),))
    copies = rows[~first]
    changes = pd.concat([
        rows[first & arrived],
        copies.assign(mask=copies["mask"] | COPY),
        copies[~arrived[~first]].assign(n=lambda x: -x["n"]),
    ])
    yield changes.groupby(COUNTED, as_index=False)["n"].sum()


def count_changes(docs: DataFrame, labels: DataFrame, buckets: int) -> DataFrame:
    """Stream of counter changes for a stream of documents (doc_id, text, source).

    `labels` (doc_id, quality, toxic) is a static table; a document counts as good or toxic if
    any row marks it so. A NULL text is empty, a NULL source the part ''. Rows that repeat both
    doc_id and text count each, and none is the other's copy. `buckets` is how many parts the
    texts' state is kept in; a part takes some 100 bytes of memory for each different text.
    """
    labels = labels.groupBy("doc_id").agg(
        *(F.max((F.col(c) == 1).cast("int")).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))))
    text = F.coalesce("text", F.lit(""))
    judged = docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), failed_filters(text).alias("mask"),
        F.substring(F.sha2(text, 256), 1, 32).alias("text_key"))
    none = F.lit(0)
    rows = judged.join(labels, "doc_id", "left").select(
        F.pmod(F.xxhash64("text_key"), F.lit(buckets)).cast("int").alias("bucket"), "text_key", F.col("doc_id").cast("long").alias("doc_id"),
        F.lit(False).alias("copy"), "part", "mask", F.coalesce("good", none).alias("good"), F.coalesce("toxic", none).alias("toxic"),
        F.lit(1).cast("long").alias("n"))
    return (
        rows.mapInPandas(_combine, DOCUMENT).groupBy("bucket")
        .applyInPandasWithState(_update, COUNTERS, "texts binary", "append", GroupStateTimeout.NoTimeout)
    )


def start_audit(docs: DataFrame, labels: DataFrame, counters: str, checkpoint: str, buckets: int = 1024) -> StreamingQuery:
    """Processes all files that are there and adds the counter changes to the folder `counters`.

    A stopped or failed run goes on from `checkpoint`, without losing or doubling documents.
    """
    changes = count_changes(docs, labels, buckets)
    return changes.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True).start(counters, "parquet", "append")


def audit_orders(counters: DataFrame) -> DataFrame:
    """Every order of the filters, step by step, from counters of documents by part and mask.

    Returns for each part, filter_order and step how many documents are kept after the step,
    removed by it, redundant (they fail its filter but went earlier), unique_fails (they fail
    this filter only), good_lost and toxic_lost (of those removed), and shapley: what the
    filter removes, summed over all orders.
    """
    n = F.col("n")
    masks = counters.groupBy("part", "mask").agg(
        F.sum(n).alias("n"), F.sum(n * F.col("good")).alias("good"), F.sum(n * F.col("toxic")).alias("toxic"))
    orders = F.split(F.lit(" ".join(map("".join, permutations(FILTERS)))), " ")
    steps = masks.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))

    def before(letter: str) -> Column:
        return F.when(F.instr("filter_order", letter) < F.col("step"), 1 << FILTERS.index(letter)).otherwise(0)

    letter = F.expr("substring(filter_order, step, 1)")
    steps = steps.withColumn("own", F.expr(f"shiftleft(1, instr('{FILTERS}', substring(filter_order, step, 1)) - 1)")).withColumn(
        "gone", F.col("mask").bitwiseAND(reduce(Column.__add__, map(before, FILTERS))) != 0)
    fails, gone = F.col("mask").bitwiseAND(F.col("own")) != 0, F.col("gone")

    def total(condition: Column, column: str, name: str) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0)).cast("long").alias(name)

    by_step = steps.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone, "n", "kept"), total(fails & ~gone, "n", "removed"), total(fails & gone, "n", "redundant"),
        total(F.col("mask") == F.col("own"), "n", "unique_fails"),
        total(fails & ~gone, "good", "good_lost"), total(fails & ~gone, "toxic", "toxic_lost"))
    return by_step.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", letter)))
