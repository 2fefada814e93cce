"""Table writers: the load strategies of the warehouse.

Tables are Parquet folders, optionally partitioned Hive-style. Every writer goes through
Spark's file commit protocol, so a lost executor only re-runs its tasks. Replacing a
table writes its next version in a folder of its own; readers see the earlier version
until the new one is complete.

* ``write_table``            - create or replace a whole table.
* ``append_rows``            - append by column name, cast to the table's types, no key check.
* ``replace_partitions``     - dynamic partition overwrite: only the batch's partitions change.
* ``clear_partitions``       - remove named partitions that a rewrite left without rows.
* ``expire_versions``        - remove replaced versions that are past retention.
* ``staged_replace``         - write a staging copy first, then replace the table from it, so a
  table that is both read and rewritten is never overwritten while being scanned.
* ``append_evolving``        - append a batch whose schema adds columns or widens types.
* ``publish_view``           - expose a transformation under a name without storing it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martworks.session import instant

HIVE_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Settings for reading and writing tables with thousands of partition folders, applied
# only where the session still has Spark's default (left value), and only for the call:
# listing folders with a bounded number of tasks instead of one task per folder, and
# keeping several writer tasks when a small table fans out into many partitions.
PARTITIONED_IO = {
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": ("10000", "64"),
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": ("1MB", "16KB"),
}


@contextmanager
def partitioned_io(spark: SparkSession) -> Iterator[None]:
    """Apply ``PARTITIONED_IO`` for the duration of one read or write."""
    changed = []
    for key, (default, tuned) in PARTITIONED_IO.items():
        if spark.conf.get(key, default) == default:
            spark.conf.set(key, tuned)
            changed.append((key, default))
    try:
        yield
    finally:
        for key, default in changed:
            spark.conf.set(key, default)


def _partitioned(df: DataFrame, partition_by: Sequence[str] | None, grouped: bool = False) -> DataFrame:
    """Group rows of one partition value into few write tasks.

    ``rebalance`` lets adaptive execution split a large partition value over several
    tasks and merge small ones, so a date holding a third of the rows does not end up
    in one task and tiny dates do not each cost a task.
    """
    if not partition_by or grouped:
        return df
    return df.hint("rebalance", *partition_by)


#: Folders that this process created. Nothing else is ever deleted.
_created: set[str] = set()


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file system and path objects for ``path``."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def _exists(spark: SparkSession, path: str) -> bool:
    fs, location = _file_system(spark, path)
    return fs.exists(location)


def _remove_created(spark: SparkSession, path: str) -> bool:
    """Delete a folder if this process created it or the folder that holds it."""
    own = any(path == made or path.startswith(f"{made}/") for made in _created)
    if own:
        fs, location = _file_system(spark, path)
        fs.delete(location, True)
    return own


def _versions(spark: SparkSession, target: str) -> tuple[list[str], list[str]]:
    """Names of all versions of a table, and of the complete ones, oldest first."""
    fs, folder = _file_system(spark, f"{target.rstrip('/')}_versions")
    if not fs.exists(folder):
        return [], []
    found = sorted(s.getPath().getName() for s in fs.listStatus(folder))
    return found, [v for v in found if _exists(spark, f"{folder}/{v}/_SUCCESS")]


def table_path(spark: SparkSession, target: str, as_of: str | dt.datetime | None = None) -> str:
    """Where a table's contents lie: its newest complete version, or ``target`` itself.

    Spark marks a version as complete in the last step of writing it, so a write that
    stops halfway leaves the table as it was. ``as_of`` asks for the newest of the
    versions that were stored with a time no later than it.
    """
    complete = _versions(spark, target)[1]
    if as_of is not None:
        complete = [v for v in complete if v[13:] and v[13:] <= _time_label(as_of)]
        if not complete:
            raise LookupError(f"{target} has no version from {as_of} or earlier")
    return f"{target.rstrip('/')}_versions/{complete[-1]}" if complete else target


def table_version(spark: SparkSession, target: str) -> int:
    """How often a table has been replaced since it was created."""
    complete = _versions(spark, target)[1]
    return int(complete[-1][:12]) if complete else 0


def _time_label(at: str | dt.datetime) -> str:
    return instant(at).strftime("%Y%m%dT%H%M%S%f")


def _next_version(spark: SparkSession, target: str, at: str | dt.datetime | None = None) -> str:
    found = _versions(spark, target)[0]
    number = int(found[-1][:12]) + 1 if found else 1
    return f"{target.rstrip('/')}_versions/{number:012d}{'' if at is None else '-' + _time_label(at)}"


def version_times(spark: SparkSession, target: str) -> list[dt.datetime]:
    """The times of a table's readable versions that were stored with one, oldest first."""
    return [dt.datetime.strptime(v[13:], "%Y%m%dT%H%M%S%f") for v in _versions(spark, target)[1] if v[13:]]


def expire_versions(spark: SparkSession, target: str, keep: int) -> list[str]:
    """Remove all but the newest ``keep`` versions of a table.

    Only versions written by this process are deleted. The paths of others that are past
    retention are returned, for whoever owns them. The current version always stays.
    """
    root = target.rstrip("/")
    known = [root] * _exists(spark, root) + [f"{root}_versions/{v}" for v in _versions(spark, target)[1]]
    return [path for path in known[: -max(keep, 1)] if not _remove_created(spark, path)]


def write_table(
    df: DataFrame,
    target: str,
    partition_by: Sequence[str] | None = None,
    mode: str = "overwrite",
    at: str | dt.datetime | None = None,
    grouped: bool = False,
) -> None:
    """Create or replace a table; ``partition_by`` gives identity partition columns.

    ``grouped``: rows of one partition already lie together, so they aren't moved again.

    A table that exists gets a new version, so it can be read at any time. Versions with
    a time ``at`` can be read by it later.
    """
    spark = df.sparkSession
    path = table_path(spark, target)
    if mode == "overwrite" and (at is not None or path != target or _exists(spark, target)):
        path = _next_version(spark, target, at)
    if not _exists(spark, path):
        _created.add(path)
    writer = _partitioned(df, partition_by, grouped).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with partitioned_io(spark):
        writer.parquet(path)


def create_partitioned_table(df: DataFrame, target: str, partition_by: Sequence[str]) -> None:
    """Drop and recreate a typed, identity-partitioned table from ``df``."""
    write_table(df, target, partition_by)


def read_table(spark: SparkSession, target: str) -> DataFrame:
    """Read a stored table with the schema of its files."""
    with partitioned_io(spark):
        return spark.read.parquet(table_path(spark, target))


def read_back(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """Read a stored table with its declared schema and column order.

    Partition columns come back typed by the schema (no inference) and in their
    declared position instead of at the end.
    """
    with partitioned_io(spark):
        return spark.read.schema(schema).parquet(table_path(spark, target)).select(*schema.fieldNames())


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name and cast them to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def append_rows(
    df: DataFrame,
    target: str,
    schema: StructType,
    partition_by: Sequence[str] | None = None,
) -> None:
    """Append rows by column name, cast to the table's types, with no key check."""
    write_table(conform(df, schema), target, partition_by, mode="append")


def replace_partitions(batch: DataFrame, target: str, partition_by: Sequence[str], grouped: bool = False) -> None:
    """Replace exactly the partitions present in ``batch``; others keep their files.

    Re-running with the same batch leaves the same table. ``grouped``: rows aren't moved
    before they are written, as for a batch that is one partition.
    """
    with partitioned_io(batch.sparkSession):
        (
            _partitioned(batch, partition_by, grouped)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(table_path(batch.sparkSession, target))
        )


def partition_dir_name(column: str, value) -> str:
    """Hive-style folder name of one partition value (dates, numbers or NULL)."""
    if value is None:
        return f"{column}={HIVE_NULL_PARTITION}"
    if isinstance(value, (dt.date, dt.datetime)):
        return f"{column}={value.isoformat()}"
    return f"{column}={value}"


def clear_partitions(
    spark: SparkSession,
    target: str,
    column: str,
    values: Iterable,
    schema: StructType,
) -> None:
    """Leave the named partitions without rows.

    Dynamic overwrite cannot empty a partition that receives no rows. The partition's
    folder is deleted if this process created the table, and otherwise overwritten with
    an empty file. ``values`` is a list of partition values, never table rows.
    """
    data_schema = StructType([f for f in schema.fields if f.name != column])
    empty = spark.createDataFrame([], data_schema)
    path = table_path(spark, target)
    for value in values:
        folder = f"{path.rstrip('/')}/{partition_dir_name(column, value)}"
        if not _remove_created(spark, folder):
            empty.coalesce(1).write.mode("overwrite").parquet(folder)


def staged_replace(
    spark: SparkSession,
    df: DataFrame,
    target: str,
    schema: StructType,
    partition_by: Sequence[str] | None = None,
    grouped: bool = False,
) -> DataFrame:
    """Replace ``target`` with ``df`` when ``df`` may itself read ``target``.

    The new contents become the table's next version, also where ``target`` doesn't exist
    yet. Earlier versions stay until ``expire_versions`` removes them. Returns the
    replaced table as read back.
    """
    write_table(conform(df, schema), target, partition_by, grouped=grouped)
    return read_back(spark, target, schema)


def append_evolving(batch: DataFrame, target: str, partition_by: Sequence[str] | None = None) -> None:
    """Append a batch with added or widened columns, leaving the old files as written.

    Read the table back with the widened schema (``read_back``): Parquet resolves
    columns by name, missing columns read as NULL and narrower decimals widen.
    """
    write_table(batch, target, partition_by, mode="append")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` under ``name`` as a temporary view; nothing is stored."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
