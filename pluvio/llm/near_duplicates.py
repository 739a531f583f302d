"""Near-duplicate documents: min-max sketches find candidates, full shingle sets decide.

A document's set holds its distinct runs of five words (A-Z lower-cased, split at ASCII
white space). Each random permutation of the shingles gives two sketch values, the
smallest and the largest, so a sketch of 316 values costs 158 hash evaluations per
shingle. Seven values make a band; documents that share a band are candidates.

Groups of copies may be very large, so candidates are never listed pair by pair:
equal sets are first reduced to one, every band names its smallest document as leader,
and the members of a leader are compared with each other inside a task, which passes on
only the links that hold them together. Large groups are cut into blocks that each hold the
leader; a document then goes to the other blocks only if its own didn't connect it to the leader.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.llm import text
from pluvio.llm.bitmaps import marked, may_hold, shared_bitmap
from pluvio.llm.components import connected_components
from pluvio.llm.frames import merged_groups
from pluvio.sources.sinks import stored

BAND_VALUES = 7
BANDS = 45
PERMUTATIONS = -(-BAND_VALUES * BANDS // 2)
FACTORS = text.mix(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64)) | np.uint64(1)
OFFSETS = text.mix(np.arange(PERMUTATIONS, dtype=np.uint64) + np.uint64(1 << 32))
BAND_FACTORS = text.mix(np.arange(BAND_VALUES, dtype=np.uint64) + np.uint64(1 << 33)) | np.uint64(1)
#: Shingles that a task compares at once; larger groups are cut into blocks of this size.
BLOCK_SHINGLES = 2_000_000

SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"


def text_shingles(column: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct five-word shingle hashes of each text."""
    for begin, end, data, offsets in text.slices(column):
        words = text.find_words(data, offsets, text.SPACES)
        hashes = text.hash_spans(data, words.starts, words.ends)
        for i in range(end - begin):
            yield text.shingles(hashes[words.first[i] : words.first[i + 1]])


def set_sums(shingles: np.ndarray) -> tuple[int, int]:
    """Two 64-bit sums that together tell whether two shingle sets are equal."""
    return int(shingles.sum().astype(np.int64)), int(text.mix(shingles).sum().astype(np.int64))


def min_max(shingles: np.ndarray) -> np.ndarray:
    """The smallest and the largest value of a shingle set under each permutation."""
    low = np.full(PERMUTATIONS, np.iinfo(np.uint64).max, np.uint64)
    high = np.zeros(PERMUTATIONS, np.uint64)
    for at in range(0, len(shingles), 1024):
        values = FACTORS[:, None] * shingles[None, at : at + 1024] + OFFSETS[:, None]
        np.minimum(low, values.min(1), out=low)
        np.maximum(high, values.max(1), out=high)
    return np.concatenate([low, high])


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One hash for each band of a sketch."""
    rows = sketch[: BANDS * BAND_VALUES].reshape(BANDS, BAND_VALUES)
    return text.mix((text.mix(rows) * BAND_FACTORS).sum(1) + np.arange(BANDS, dtype=np.uint64))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        count, one, two, keys = [], [], [], []
        for shingles in text_shingles(batch.column(1)):
            count.append(len(shingles))
            a, b = set_sums(shingles)
            one.append(a)
            two.append(b)
            keys.append(band_keys(min_max(shingles)).view(np.int64) if len(shingles) else np.zeros(0, np.int64))
        ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
        bands = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *keys])))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(count, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()), bands],
            ["doc_id", "n_shingles", "set_a", "set_b", "bands"])


def _shingle_sets(wanted: Broadcast):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Shingle sets of the wanted documents as bytes, a few documents at a time."""
        for batch in batches:
            batch = batch.filter(pa.array(marked(wanted.value, batch.column(0).to_numpy())))
            for begin in range(0, batch.num_rows, 200):
                part = batch.slice(begin, 200)
                found = pa.array([s.tobytes() for s in text_shingles(part.column(1))], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), found], ["doc_id", "shingles"])
    return sets


def group_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Links that connect the documents of a group exactly as all its links would, and which
    documents they connect to the first.

    Two documents link if 100 * intersection >= percent * union. A document is compared
    only with those that it isn't connected to yet.
    """
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    begins = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    seen = np.zeros(codes.max() + 1, bool)
    group, links = np.arange(len(ids)), []
    for i in range(len(ids)):
        if (group == group[i]).all():
            break
        own = codes[begins[i] : begins[i] + sizes[i]]
        seen[own] = True
        common = np.add.reduceat(seen[codes], begins, dtype=np.int64)
        seen[own] = False
        near = 100 * common >= percent * (sizes + sizes[i] - common)
        for j in np.flatnonzero(near & (group != group[i])):
            if group[j] != group[i]:
                links.append((min(ids[i], ids[j]), max(ids[i], ids[j])))
                group[group == group[j]] = group[i]
    return links, group == group[0]


def _links(percent: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links within each block, and its documents that are not connected to the leader."""
        for table in merged_groups(batches, ["leader", "block"]):
            ids, leader = table["doc_id"].to_numpy(), table["leader"][0].as_py()
            found, near = group_links(ids, [np.frombuffer(s.as_py(), np.uint64) for s in table["shingles"]], percent)
            apart = [(i, None) for i in ids[~near].tolist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([leader] * len(found + apart), pa.int64()), *(pa.array([x[k] for x in found + apart], pa.int64()) for k in (0, 1))],
                ["leader", "low", "high"])
    return links


def verified_links(docs: DataFrame, bands: DataFrame, percent: int) -> DataFrame:
    """Links between documents that share a band, enough to connect what all links connect.

    `docs` has doc_id and text, `bands` doc_id, n_shingles and one `band` a row, for
    documents whose sets all differ. Returns `low` and `high`.
    """
    leaders = bands.groupBy("band").agg(F.min("doc_id").alias("leader"), F.count("*").alias("n")).filter("n > 1")
    leaders = stored(leaders.select("band", "leader"), "leaders")
    # Nearly all bands are one document's only, and aren't shuffled for the join.
    shared = bands.filter(may_hold(shared_bitmap(leaders, "band"), "band"))
    members = stored(shared.join(leaders, "band").select("leader", "doc_id", "n_shingles").distinct(), "members")
    sets = docs.select("doc_id", "text").mapInArrow(_shingle_sets(shared_bitmap(members, "doc_id")), "doc_id long, shingles binary")
    blocks = members.groupBy("leader").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    members = members.join(blocks, "leader").select("leader", "doc_id", "blocks", F.pmod(F.xxhash64("doc_id"), "blocks").alias("block"))

    def in_all_blocks(rows: DataFrame) -> DataFrame:
        return rows.select("leader", "doc_id", "blocks", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))

    def compared(rows: DataFrame) -> DataFrame:
        return (
            rows.join(sets, "doc_id").repartition("leader", "block").sortWithinPartitions("leader", "block", "doc_id")
            .select("leader", "block", "doc_id", "shingles").mapInArrow(_links(percent), "leader long, low long, high long")
        )

    # The leader has the smallest doc_id of its group, so it comes first in every block.
    placed = members.filter("doc_id != leader").unionByName(in_all_blocks(members.filter("doc_id = leader")))
    found = stored(compared(placed), "compared")
    apart = found.filter("high IS NULL").select("leader", F.col("low").alias("doc_id")).join(blocks.filter("blocks > 1"), "leader")
    if not apart.isEmpty():
        rest = placed.join(apart.select("leader").distinct(), "leader", "left_semi").unionByName(in_all_blocks(apart)).distinct()
        found = found.unionByName(compared(rest))
    return found.filter("high IS NOT NULL").select("low", "high")


def near_duplicate_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Each document with the group of near copies that it belongs to.

    `docs` has a unique integer `doc_id` and a `text`; other columns are ignored. Two
    documents link if their sets share at least `percent` hundredths of their union.
    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable through
    links) and kept (true for that document). Texts that are NULL, empty or only white
    space have no shingles and link with nothing. Repeated rows are one document's.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stored(docs.mapInArrow(_sketches, SKETCH), "sketches")
    classes = sketches.filter("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id"))
    classes = stored(classes, "classes")
    first = sketches.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    bands = stored(first.select("doc_id", "n_shingles", "bands"), "bands").select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    found = connected_components(verified_links(docs, bands, percent))
    classes = classes.join(found, F.col("first_id") == F.col("node"), "left").select(
        "set_a", "set_b", F.coalesce("component", "first_id").alias("component_id"))
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (
        sketches.drop("bands").join(classes, ["set_a", "set_b"], "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
    )
