"""MinHash fingerprints of documents, and the near copies found by them.

A fingerprint keeps, for each of 128 universal hash permutations, the low 16 bits of the
smallest permuted shingle. The share of equal positions estimates how much two texts'
shingle sets overlap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.llm import text
from pluvio.llm.components import connected_components
from pluvio.llm.near_duplicates import set_sums, text_shingles, verified_links
from pluvio.sources.sinks import stored

PERMUTATIONS = 128
FACTORS = text.mix(np.arange(PERMUTATIONS, dtype=np.uint64) + np.uint64(1 << 40)) | np.uint64(1)
OFFSETS = text.mix(np.arange(PERMUTATIONS, dtype=np.uint64) + np.uint64(1 << 41))
DIGITS = 4
#: Positions of a fingerprint that make one band. The 25 bands miss two texts that share 80 % of
#: their shingles once in some 20,000 times, and bring 6 % of those that share 30 % together.
BAND_VALUES = 5

SIGNATURE = "n_shingles long, set_a long, set_b long, fingerprint string"


def fingerprint(shingles: np.ndarray) -> str:
    """The fingerprint of a shingle set in hexadecimal digits, four for each permutation."""
    low = np.full(PERMUTATIONS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 1024):
        np.minimum(low, (FACTORS[:, None] * shingles[None, at : at + 1024] + OFFSETS[:, None]).min(1), out=low)
    return (text.mix(low) if len(shingles) else low).astype(">u2").tobytes().hex()


def signatures(column: pa.Array) -> pa.StructArray:
    """The signature of each text: n_shingles, set_a and set_b, which tell whether two shingle
    sets are equal, and the fingerprint. NULL, empty and blank texts share one signature."""
    rows = [(len(s), *set_sums(s), fingerprint(s)) for s in text_shingles(column)]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
    return pa.StructArray.from_arrays(
        [pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)], [c.split()[0] for c in SIGNATURE.split(", ")])


def with_signature(docs: DataFrame) -> DataFrame:
    """doc_id and the fields of each text's signature."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signed = signatures(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *signed.flatten()], ["doc_id", *(f.name for f in signed.type)])

    return docs.select("doc_id", "text").mapInArrow(sign, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {SIGNATURE}")


def likeness(one: Column, other: Column) -> Column:
    """Estimated overlap of two fingerprints' shingle sets, from 0 to 1."""
    def value(x: Column, k: Column) -> Column:
        return F.substring(x, k * DIGITS + 1, F.lit(DIGITS))

    positions = F.sequence(F.lit(0), F.lit(PERMUTATIONS - 1))
    return F.size(F.filter(positions, lambda k: value(one, k) == value(other, k))) / F.lit(float(PERMUTATIONS))


def near_copies(docs: DataFrame, signed: DataFrame | None = None, percent: int = 80) -> DataFrame:
    """Documents of which another text is a near copy, with the smallest doc_id of their group.

    Equal shingle sets count once. Fingerprints that agree in a whole band are joined, and
    the documents' full shingle sets must then share `percent` hundredths of their union. `docs` has a unique integer
    doc_id and a text; `signed` has doc_id and the fields of the texts' signatures, if these
    are known already. Returns doc_id and group_id for documents in groups of two or
    more. Texts without words are nobody's copy; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    if signed is None:
        signed = stored(with_signature(docs), "signatures")
    width = BAND_VALUES * DIGITS
    bands = F.transform(
        F.sequence(F.lit(0), F.lit(PERMUTATIONS // BAND_VALUES - 1)),
        lambda k: F.xxhash64(k, F.substring("fingerprint", k * width + 1, F.lit(width))))
    known = signed.filter("n_shingles > 0")
    first = stored(known.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id")), "first-of-equals")
    banded = known.select("doc_id", "n_shingles", bands.alias("bands")).join(
        first.select(F.col("first_id").alias("doc_id")).hint("merge"), "doc_id", "left_semi")
    banded = stored(banded, "bands").select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    found = connected_components(verified_links(docs, banded, percent))
    group = F.coalesce("component", "first_id")
    grouped = known.select("doc_id", "set_a", "set_b").join(first, ["set_a", "set_b"]).join(
        found, F.col("first_id") == F.col("node"), "left").select("doc_id", group.alias("group_id"))
    large = grouped.groupBy("group_id").count().filter("count > 1").select("group_id")
    return grouped.join(large, "group_id", "left_semi").select("doc_id", "group_id")
