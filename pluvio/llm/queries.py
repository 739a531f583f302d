"""The training-data operators applied to the tables of a data folder.

Each function takes the session and a folder of Parquet tables and returns a DataFrame.
Public vocabularies are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm import decontamination, filter_audit, languages, licenses, near_duplicates, packing, personal_data, phrases, quality, token_counts, warc
from pluvio.session import fresh_folder, join_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """A fixed fold number of each document, from 0."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and where it begins."""
    return decontamination.benchmark_matches(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages into web archives and reads their records back."""
    archive = fresh_folder(spark, "page-archive")
    warc.write_archives(table(spark, folder, "pages"), archive)

    def page(urn: str) -> Column:
        return F.substring(urn, len(warc.PAGE_URN) + 1, 20).cast("long")

    return warc.read_archives(spark, archive, with_payload=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "target_uri")


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of the permitted lengths."""
    counted = packing.with_token_count(table(spark, folder, "documents"), vocabulary("byte_bpe_multi_50k.tiktoken"))
    return packing.pack_documents(counted)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word shingles."""
    return near_duplicates.near_duplicate_groups(table(spark, folder, "documents"), percent=85)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three of four folds."""
    docs = table(spark, folder, "documents")
    model = languages.learn_languages(docs.filter(fold(4) != 2), vocabulary("piece_bpe_32k.model"))
    return languages.identify_languages(docs, model).select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from the labels of two of three folds."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    scored = quality.score_quality(docs, quality.learn_quality(labels.filter(fold(3) != 1), docs))
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names or grants."""
    return licenses.scan_licenses(table(spark, folder, "documents"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data, with counts and a digest of the fixed patterns' spans."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.with_spans(docs, personal_data.learn_labelers(docs))
    base = F.filter("personal_data", lambda s: s.kind.isin(personal_data.BASE_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("personal_data", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    def told(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    return found.select(
        "doc_id", *map(count, personal_data.BASE_KINDS), F.sha2(told(base), 256).alias("base_sha256"),
        told(F.col("personal_data")).alias("spans"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than 512 tokens."""
    counted = token_counts.with_token_counts(table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each source, in every order; the documents' files are read in four portions."""
    docs = table(spark, folder, "documents")
    files = -(-len(docs.inputFiles()) // 4)
    # As a pattern, the path may name a folder or a single file.
    stream = spark.readStream.schema(docs.schema).option("maxFilesPerTrigger", max(files, 1)).parquet(join_path(folder, "documents.parque[t]"))
    counters = fresh_folder(spark, "filter-counters")
    filter_audit.start_audit(stream, table(spark, folder, "labels"), counters, fresh_folder(spark, "filter-audit")).awaitTermination()
    return filter_audit.audit_orders(spark.read.schema(filter_audit.COUNTERS).parquet(counters))


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 most telling phrases of each language, with the counts of their parts."""
    return phrases.collocations(table(spark, folder, "documents"))
