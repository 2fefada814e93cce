"""File layout that serves lookups by either of two columns."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def along_curve(rows: DataFrame, first: str, second: str, file_rows: int = 2_000_000, min_files: int = 16) -> DataFrame:
    """Deal rows into files along a winding curve over two columns.

    ``first`` is cut into bands of about as many rows each, as many as a band will have
    files. The curve runs up ``second`` (a date or number) in one band and down in the
    next, so that a file covers a short range of both columns, also where it spans two
    bands. A lookup by either column then skips all but about the square root of the
    files, by their minimum and maximum. A value with very many rows fills a band of its own.
    """
    kind = rows.schema[second].dataType.typeName()
    found = rows.agg(F.count(F.lit(1)).alias("n")).first()
    files = max(min_files, -(-found.n // file_rows))
    bands = isqrt(files)
    shares = [n / bands for n in range(1, bands)]
    cuts = rows.agg(F.percentile_approx(first, shares)).first()[0] if shares else None
    band = F.coalesce(sum(((F.col(first) > F.lit(cut)).cast("int") for cut in sorted(set(cuts or []))), F.lit(0)), F.lit(0))
    height = F.unix_date(second) if kind == "date" else F.col(second).cast("double")
    curve = rows.withColumn("_band", band).withColumn("_height", F.when(F.col("_band") % 2 == 0, height).otherwise(-height))
    order = ["_band", "_height", first]
    return curve.repartitionByRange(files, *order).sortWithinPartitions(*order).drop("_band", "_height")


#: Rows that one task sorts or groups by key.
TASK_ROWS = 1_000_000


def tasks_for(rows: DataFrame, task_rows: int = TASK_ROWS) -> int:
    """How many tasks to deal ``rows`` to, by a key, for about ``task_rows`` rows each.

    Tasks are otherwise sized by compressed bytes, of which narrow rows need so few that one
    task may hold many millions of them. ``rows`` are counted, so pass a stored table.
    """
    return max(-(-rows.count() // task_rows), rows.sparkSession.sparkContext.defaultParallelism)
