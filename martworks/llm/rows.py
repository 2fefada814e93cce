"""Row identity, stored intermediate tables and word splitting shared by the operators."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.session import work_dir

#: What separates words: the space and the control characters tab to carriage return.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    This cuts the lineage, and a lost executor costs only the tasks it was running. The
    shuffle files of the write are removed with it, as nothing reads them again.
    """
    spark, path = df.sparkSession, work_dir(df.sparkSession, label)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def on_files(docs: DataFrame) -> DataFrame:
    """``docs`` itself if it is a plain read of files, else a stored copy of it."""
    try:
        docs.select(docs.metadataColumn("_metadata")["row_index"])
        return docs
    except AnalysisException:
        return stored(docs, "rows")


def located(docs: DataFrame) -> DataFrame:
    """Two columns: ``row`` (a struct of every input column) and ``locator``.

    The locator names the row's file and its position there, so it is the same on every
    read and tells apart rows that are equal in all columns. Callers that match locators
    of two results pass both the same ``on_files`` table. Keeping the input columns
    inside ``row`` lets callers add columns of any name.
    """
    docs = on_files(docs)
    at = docs.metadataColumn("_metadata")
    return docs.select(
        F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"),
        F.concat_ws("#", at["file_path"], at["row_index"]).alias("locator"),
    )


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    return F.translate(text, UPPER, LOWER)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")
