"""Per-key order sequence and running total that stay fast when one key is huge.

The rows of a key are numbered by one window, so they move once. A window would send all
orders of a very large customer to one task, though. The rows of keys with more than
``KEY_ROWS`` rows are therefore cut into chunks that are contiguous in the ordering, (date,
block of ``block_size`` consecutive ids):

1. each chunk is aggregated (count, sum) with map-side partial aggregation;
2. a window over the per-key chunk totals gives each chunk the count and sum of
   everything before it, and the key's grand totals: the chunk's head;
3. heads and rows are dealt by date together, and each chunk's rows are numbered and
   summed on from its head.

The input is read several times, so pass a stored table rather than the reductions behind it.

``keep`` restricts numbering to some rows (an incremental load's date filter). Only these
are cut, sorted and numbered, while the grand totals still cover all rows, by one
aggregation per key; ``base`` continues earlier numbering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martworks.operators.layout import tasks_for


#: Rows of one key that one window numbers; keys with more are cut into chunks.
KEY_ROWS = 500_000
#: Rows of one date that go to one task; dates with more are dealt in parts.
DATE_ROWS = 2_000_000


def _nullable_sum(a: Column, b: Column) -> Column:
    """``a + b`` where NULL means 'no value yet': NULL only if both are NULL."""
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
        F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    )


def _with_base(df: DataFrame, key: str, base: DataFrame | None) -> DataFrame:
    if base is None:
        return df.withColumn("_base_count", F.lit(0)).withColumn("_base_total", F.lit(None).cast("decimal(20,2)"))
    return df.join(
        base.select(key, F.col("base_count").alias("_base_count"), F.col("base_total").alias("_base_total")),
        key,
        "left",
    ).withColumn("_base_count", F.coalesce(F.col("_base_count"), F.lit(0)))


def _in_blocks(rows: DataFrame, id_col: str, block_size: int) -> DataFrame:
    return rows.withColumn("_block", F.coalesce(F.floor(F.col(id_col) / F.lit(block_size)), F.lit(-1)))


def _by_date(rows: DataFrame, sizes: DataFrame, date_col: str) -> DataFrame:
    """Rows dealt by date; those of a very large date by date and id block."""
    large = sizes.where(F.col("_n") > DATE_ROWS).select(F.col(date_col).alias("_large"), F.ceil(F.col("_n") / DATE_ROWS).alias("_parts"))
    if large.isEmpty():
        return rows.repartition(date_col)
    # One row per large date.
    found = rows.join(F.broadcast(large), F.col(date_col).eqNullSafe(F.col("_large")) & F.col("_parts").isNotNull(), "left")
    part = F.coalesce(F.pmod("_block", "_parts"), F.lit(0))
    return found.withColumn("_part", part).drop("_large", "_parts").repartition(date_col, "_part")


def _chunked(
    rows: DataFrame,
    key: str,
    date_col: str,
    id_col: str,
    value_col: str,
    totals: tuple[str, str] | None,
    block_size: int,
) -> DataFrame:
    chunk = [date_col, key, "_block"]
    sizes = rows.groupBy(date_col).agg(F.count(F.lit(1)).alias("_n"))
    rows = _in_blocks(rows, id_col, block_size)
    stats = rows.groupBy(*chunk).agg(
        F.count(F.lit(1)).alias("_rows"), F.count(id_col).alias("_ids"), F.sum(value_col).alias("_sum")
    )
    before = Window.partitionBy(key).orderBy(F.asc_nulls_last(date_col), "_block").rowsBetween(Window.unboundedPreceding, -1)
    head = [F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("rows"), F.sum("_sum").over(before).alias("sum")]
    if totals is not None:
        whole = Window.partitionBy(key)
        head += [F.sum("_ids").over(whole).alias("all_rows"), F.sum("_sum").over(whole).alias("all_sum")]
    heads = stats.select(*chunk, F.struct(*head).alias("_head"))
    up_to_here = (Window.unboundedPreceding, Window.currentRow)
    dealt = _by_date(rows.unionByName(heads, allowMissingColumns=True), sizes, date_col)
    parts = [c for c in dealt.columns if c == "_part"]
    # A chunk's head comes first and is a row without an id or a value.
    inside = Window.partitionBy(date_col, *parts, key, "_block").orderBy(F.col("_head").isNull(), id_col).rowsBetween(*up_to_here)
    found = dealt.withColumns(
        {"_from": F.first("_head").over(inside), "_n": F.count(F.lit(1)).over(inside) - 1, "_sum": F.sum(value_col).over(inside)}
    )
    found = found.where("_head is null").drop(*parts)
    numbered = found.withColumn("_seq", F.col("_from.rows") + F.col("_n")).withColumn("_run", _nullable_sum(F.col("_from.sum"), F.col("_sum")))
    if totals is not None:
        numbered = numbered.withColumn(totals[0], F.col("_from.all_rows")).withColumn(totals[1], F.col("_from.all_sum"))
    return numbered.drop("_block", "_head", "_from", "_n", "_sum")


def _numbered(
    rows: DataFrame, key: str, date_col: str, id_col: str, value_col: str, totals: tuple[str, str] | None, block_size: int
) -> DataFrame:
    """Rows with ``_seq`` and ``_run``: by one window, or in chunks for very large keys."""
    # Inside a struct NULL keys are equal, so they join like any other.
    large = rows.groupBy(F.struct(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > KEY_ROWS).select("_key")
    chunked, tasks = None, tasks_for(rows)
    if not large.isEmpty():
        # At most one row for every KEY_ROWS rows.
        keyed, large = rows.withColumn("_key", F.struct(key)), F.broadcast(large)
        chunked = _chunked(keyed.join(large, "_key", "left_semi").drop("_key"), key, date_col, id_col, value_col, totals, block_size)
        rows = keyed.join(large, "_key", "left_anti").drop("_key")
    whole = Window.partitionBy(key)
    upto = whole.orderBy(F.asc_nulls_last(date_col), id_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = {"_seq": F.count(F.lit(1)).over(upto), "_run": F.sum(value_col).over(upto)}
    if totals is not None:
        found |= {totals[0]: F.count(id_col).over(whole), totals[1]: F.sum(value_col).over(whole)}
    # Tasks of bounded size sort their rows in memory, however many there are in all.
    rows = rows.repartition(tasks, key).withColumns(found)
    return rows if chunked is None else rows.unionByName(chunked)


def _with_totals(rows: DataFrame, of: DataFrame, key: str, id_col: str, value_col: str, totals: tuple[str, str]) -> DataFrame:
    """``rows`` with the count and sum of all rows that ``of`` has for their key."""
    found = of.groupBy(F.struct(key).alias("_key")).agg(F.count(id_col).alias(totals[0]), F.sum(value_col).alias(totals[1]))
    return rows.withColumn("_key", F.struct(key)).join(found, "_key", "left").drop("_key")


def sequence_and_running_total(
    df: DataFrame,
    key: str,
    date_col: str,
    id_col: str,
    value_col: str,
    sequence_name: str = "order_sequence",
    total_name: str = "running_total",
    total_type: str = "decimal(20,2)",
    keep: Column | None = None,
    base: DataFrame | None = None,
    totals: tuple[str, str] | None = None,
    block_size: int = 1 << 16,
    by_date: bool = True,
) -> DataFrame:
    """Number each key's rows from 1 and add a running sum of ``value_col``.

    Rows are ordered by ``date_col`` ascending with NULL dates last, then by ``id_col``,
    which must be unique within a key. The running total sums the non-NULL values up
    to and including the row and is NULL while all are NULL.

    ``keep``: only rows where it holds are numbered and returned.
    ``base``: continue earlier numbering - a frame with ``key``, ``base_count`` (rows
    already numbered) and ``base_total`` (the last running total), one row per key.
    ``totals``: names for the key's row count (non-NULL ids) and value sum over all
    rows, kept or not.

    Without ``keep`` and ``base``, rows of one date come back together, those of a very
    large date in a few parts, ready for a table with a folder per date. ``by_date=False``
    leaves them where they were numbered, which saves a move if they are only added up.
    """
    if keep is None:
        numbered = _numbered(df, key, date_col, id_col, value_col, totals, block_size)
        if base is None and by_date:
            sizes = df.groupBy(date_col).agg(F.count(F.lit(1)).alias("_n"))
            numbered = _by_date(_in_blocks(numbered, id_col, block_size), sizes, date_col).drop("_block", "_part")
    else:
        numbered = _numbered(df.where(keep), key, date_col, id_col, value_col, None, block_size)
        if totals is not None:
            numbered = _with_totals(numbered, df, key, id_col, value_col, totals)
    numbered = _with_base(numbered, key, base)
    out = numbered.withColumn(sequence_name, (F.col("_base_count") + F.col("_seq")).cast("bigint")).withColumn(
        total_name, _nullable_sum(F.col("_base_total"), F.col("_run")).cast(total_type)
    )
    if totals is not None:
        out = out.withColumn(totals[0], F.col(totals[0]).cast("bigint"))
    return out.drop("_seq", "_run", "_base_count", "_base_total")
