"""Writers: report text, delimited exports and versioned tables.

A *versioned table* is a folder of complete snapshots, ``<base>/version=<n>``,
each written by one Spark job and marked complete by the job's ``_SUCCESS``
file. Readers take the highest complete version, so a job that dies while
writing leaves the previous snapshot in force, and re-running the same step
rewrites the same version: restarts neither lose nor double rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvio.session import fresh_folder, join_path


def write_text_lines(df: DataFrame, column: str, path: str, mode: str = "errorifexists") -> None:
    """One value per line, no key; fails if ``path`` already exists, unless ``mode`` says otherwise."""
    df.select(column).write.mode(mode).text(path)


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = True,
                    mode: str = "errorifexists") -> None:
    """Delimited text with a header line and no index column."""
    df.write.mode(mode).option("header", header).option("sep", sep).csv(path)


#: Makes Spark delete a query's shuffle files when the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The same rows, written once to the cluster's shared folder and read back.

    Later steps start from files that outlive any executor, and the planner knows
    the table's real size. The shuffle files behind the table are deleted at once.
    """
    spark = df.sparkSession
    path, before = fresh_folder(spark, purpose), spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def versions(spark: SparkSession, base: str) -> list[int]:
    """Versions under ``base``, complete or not, newest first."""
    p, fs = _fs(spark, base)
    if not fs.exists(p):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(p)]
    return sorted((int(n[8:]) for n in names if n.startswith("version=") and n[8:].isdigit()), reverse=True)


def latest_version(spark: SparkSession, base: str, before: int | None = None) -> int | None:
    """The newest complete version, looked for from the top."""
    return next((v for v in versions(spark, base) if (before is None or v < before)
                 and path_exists(spark, join_path(version_path(base, v), "_SUCCESS"))), None)


def version_path(base: str, version: int) -> str:
    return join_path(base, f"version={version}")


def read_latest(spark: SparkSession, base: str, before: int | None = None) -> DataFrame | None:
    """The newest complete snapshot (older than ``before`` if given), or None."""
    v = latest_version(spark, base, before)
    return None if v is None else spark.read.parquet(version_path(base, v))


def write_version(df: DataFrame, base: str, version: int, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as snapshot ``version``, replacing a partial earlier attempt."""
    path = version_path(base, version)
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path
