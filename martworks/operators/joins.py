"""Joins of a dimension to a fact table that is skewed on the join key.

Adaptive execution splits an oversized join partition only on a side whose rows may be
duplicated safely: either side of an inner join, the preserved side of an outer join.
``dimension_left_join`` keeps every dimension row like ``dim LEFT JOIN fact`` but is
planned as an inner join (both sides splittable) plus an anti join against the fact's
distinct keys, which partial aggregation shrinks to one row per key and map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dimension_left_join(
    dim: DataFrame,
    fact: DataFrame,
    key: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """``dim LEFT JOIN fact USING (key)`` with skew-splittable plans.

    Rows of ``fact`` whose key is NULL or unmatched drop out; a ``dim`` row without
    facts appears once with NULL fact columns. ``columns`` fixes the output order.
    """
    matched = dim.join(fact, key, "inner")
    fact_keys = fact.select(key).where(F.col(key).isNotNull()).distinct()
    unmatched = dim.join(fact_keys, key, "left_anti")
    for field in fact.schema.fields:
        if field.name != key:
            unmatched = unmatched.withColumn(field.name, F.lit(None).cast(field.dataType))
    out = matched.unionByName(unmatched)
    return out.select(*columns) if columns else out


def without_match(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose key no row of ``other`` carries (NULL keys are kept)."""
    keys = other.select(key).where(F.col(key).isNotNull()).distinct()
    return df.join(keys, key, "left_anti")


def upsert(existing: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Rows of ``existing`` whose key the batch lacks, plus every batch row.

    With one batch row per key the result has one row per key, and applying the same
    batch again gives the same rows.
    """
    return existing.join(batch.select(key).distinct(), key, "left_anti").unionByName(
        batch.select(*existing.columns)
    )
