"""Reduce change logs: the newest row per key, and groups of exact repeats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Keep the newest row of each key of a change log.

    Rows are compared on ``order_by`` (greatest wins, NULL counting as oldest), then
    on the remaining columns, so exact repeats collapse to one row and the result is
    repeatable. Implemented as one aggregation taking the greatest struct per key:
    map-side partial aggregation already drops superseded rows before the shuffle, and
    a key with very many rows costs no more than any other.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    newest = F.max(F.struct(*order_by, *rest)).alias("_newest")
    return df.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_newest.{c}").alias(c) for c in order_by + rest]).select(
        *df.columns
    )


def exact_duplicates(df: DataFrame, count_name: str = "copies") -> DataFrame:
    """One row per group of identical rows (NULL equal to NULL) that occurs at least
    twice, with the group's size. Partial aggregation keeps the shuffle small."""
    cols = df.columns
    return (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )
