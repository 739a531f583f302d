"""From raw documents to training sequences, in five stages.

Each stage reads all that the one before kept, with any further columns. Rows that repeat a
document are kept or dropped together, and an empty table gives an empty table. Between stages the documents are written as
Parquet to the cluster's shared folder, so a stage that fails can start again from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm import decontamination, languages, near_duplicates, packing, personal_data
from pluvio.llm.queries import table, vocabulary
from pluvio.sources.sinks import stored


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose doc_id is not among the rejected."""
    return docs.join(stored(rejected.select("doc_id").distinct(), "rejected"), "doc_id", "left_anti").select(docs.columns)


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents in no language: those without text or letters."""
    model = languages.learn_languages(docs, vocabulary("piece_bpe_32k.model"))
    if not model:
        return docs.filter(languages.has_letters("text"))
    found = languages.identify_languages(docs, model)
    return without(docs, found.filter(F.col("lang_pred") == languages.UNDETERMINED))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return without(docs, near_duplicates.near_duplicate_groups(docs).filter("NOT kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return without(docs, decontamination.benchmark_matches(docs, table(spark, folder, "benchmark")))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data and secrets by their kind."""
    # Other columns wait in a struct, so their names can't clash with those of the spans.
    others = F.struct(*(c for c in docs.columns if c != "text")).alias("others")
    found = personal_data.with_spans(docs.select("text", others), personal_data.learn_labelers(docs))
    clean = personal_data.redact(found).select("others.*", "text")
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents' tokens into training sequences."""
    return packing.pack_documents(packing.with_token_count(docs, vocabulary("byte_bpe_multi_50k.tiktoken")))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of a data folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
