"""Type-2 change history: snapshots, merges, point-in-time reads and version analysis.

A history table holds one row per version of a key, valid over ``[valid_from, valid_to)``;
a NULL ``valid_to`` marks the open version. Besides the tracked attributes it carries
``updated_at`` (the change time), ``snapshot_timestamp`` (when the run that wrote the
version ran) and ``version_updated_at`` (equal to ``valid_from``).

Merges only touch open versions: the batch is joined to the open rows of its keys,
closed versions pass through untouched, and the result is the union of kept, closed
and new rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martworks.functions.columns import condition_flag, days_valid, midnight
from martworks.functions.filters import filter_lookback
from martworks.operators.latest import latest_per_key
from martworks.session import instant, ts_lit

Instant = str | dt.datetime | dt.date


def snapshot_batch(
    rows: DataFrame,
    key: str,
    change_date: str,
    run_ts: Instant,
    lookback_days: int | None = None,
    arrived_before: Instant | None = None,
) -> DataFrame:
    """Prepare one snapshot run's batch from a change log.

    Keeps rows that had arrived before ``arrived_before`` (by ``loaded_at``) and, with a
    lookback, rows whose change date is at most ``lookback_days`` before the run date
    (filtered before ranking, which is equivalent because ranking is on the same date);
    reduces them to the newest row per key; and sets ``updated_at`` to midnight of the
    change date. ``loaded_at`` is dropped.
    """
    if arrived_before is not None:
        rows = rows.where(F.col("loaded_at") < ts_lit(arrived_before))
    if lookback_days is not None:
        rows = rows.where(filter_lookback(change_date, instant(run_ts).date(), lookback_days))
    latest = latest_per_key(rows, key, [change_date, "loaded_at"])
    return latest.drop("loaded_at").withColumn("updated_at", midnight(change_date))


def _new_versions(candidates: DataFrame, attrs: Sequence[str], stamp: Column, run_ts: Instant) -> DataFrame:
    return candidates.select(
        *attrs,
        stamp.alias("updated_at"),
        ts_lit(run_ts).alias("snapshot_timestamp"),
        stamp.alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        stamp.alias("version_updated_at"),
    )


def _open_versions(history: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """The newest open version of each key: ``_has_open`` and the columns as ``_old_*``."""
    newest = F.max(F.struct("valid_from", *[c for c in columns if c != "valid_from"])).alias("_newest")
    return history.where(F.col("valid_to").isNull()).groupBy(key).agg(newest).select(
        key, F.lit(True).alias("_has_open"), *[F.col(f"_newest.{c}").alias(f"_old_{c}") for c in columns]
    )


def _close(history: DataFrame, closes: DataFrame, key: str) -> DataFrame:
    """Close the open versions of each key in ``closes`` (``_close_at``).

    A key should have one. Of several, each older one ends where the next one starts,
    and copies of one version become a single row.
    """
    cols = history.columns
    closing = F.col("valid_to").isNull() & F.col("_close_at").isNotNull()
    newer = F.lag("valid_from").over(Window.partitionBy(key, "_closing").orderBy(F.desc("valid_from")))
    return (
        history.join(closes, key, "left")
        .withColumn("_closing", closing)
        .withColumn("_newer", F.when(F.col("_closing"), newer))
        .where(F.col("_newer").isNull() | (F.col("_newer") != F.col("valid_from")))
        .withColumn("valid_to", F.when(F.col("_closing"), F.coalesce("_newer", "_close_at")).otherwise(F.col("valid_to")))
        .select(*cols)
    )


def scd2_timestamp(history: DataFrame, batch: DataFrame, key: str, run_ts: Instant) -> DataFrame:
    """Apply a batch with the timestamp rule.

    ``batch`` has one row per key with the tracked attributes and ``updated_at``. A key
    without an open version gets one; a key whose ``updated_at`` is later than its open
    version's ``valid_from`` closes that version at ``updated_at`` and opens a new one;
    otherwise nothing changes, even if attributes differ. Replaying a batch changes
    nothing.
    """
    attrs = [c for c in history.columns if c not in ("updated_at", "snapshot_timestamp", "valid_from", "valid_to", "version_updated_at")]
    cand = batch.join(_open_versions(history, key, ["valid_from"]), key, "left")
    changed = cand.where(
        F.col("_has_open").isNull() | F.coalesce(F.col("updated_at") > F.col("_old_valid_from"), F.lit(False))
    )
    closes = changed.where(F.col("_has_open").isNotNull()).select(key, F.col("updated_at").alias("_close_at"))
    new = _new_versions(changed, attrs, F.col("updated_at"), run_ts)
    return _close(history, closes, key).unionByName(new)


def scd2_check(
    history: DataFrame,
    batch: DataFrame,
    key: str,
    check_cols: Sequence[str],
    run_ts: Instant,
) -> DataFrame:
    """Apply a batch with the check rule.

    A key without an open version, or whose checked columns differ from the open
    version's (NULL equal to NULL), gets a new version stamped with the run time; a
    changed key's open version closes at the run time. Unchanged keys keep their open
    version and its old values, even if unchecked columns differ.
    """
    attrs = [c for c in history.columns if c not in ("updated_at", "snapshot_timestamp", "valid_from", "valid_to", "version_updated_at")]
    cand = batch.join(_open_versions(history, key, check_cols), key, "left")
    differs = F.lit(False)
    for c in check_cols:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    changed = cand.where(F.col("_has_open").isNull() | differs)
    stamp = ts_lit(run_ts)
    closes = changed.where(F.col("_has_open").isNotNull()).select(key, stamp.alias("_close_at"))
    new = _new_versions(changed, attrs, stamp, run_ts)
    return _close(history, closes, key).unionByName(new)


def current_versions(history: DataFrame) -> DataFrame:
    """Open versions only."""
    return history.where(F.col("valid_to").isNull())


def versions_as_of(history: DataFrame, ts: Instant) -> DataFrame:
    """The version valid at ``ts``: ``valid_from <= ts < valid_to`` (open ends never)."""
    t = ts_lit(ts)
    return history.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))


def audit_trail(history: DataFrame, key: str = "customer_id", keys: Sequence | None = None) -> DataFrame:
    """Versions of the chosen keys (all keys by default), labelled CURRENT or HISTORICAL."""
    if keys is not None:
        history = history.where(F.col(key).isin(list(keys)))
    return history.withColumn(
        "version_state", F.when(F.col("valid_to").isNull(), F.lit("CURRENT")).otherwise(F.lit("HISTORICAL"))
    )


def version_analysis(history: DataFrame, run_ts: Instant, key: str = "customer_id") -> DataFrame:
    """Duration and number of each version, with the key's version count and path.

    All per-key values come from windows over one partitioning of the history, so the
    versions are shuffled once and never joined back to their own aggregate.
    """
    ordered = Window.partitionBy(key).orderBy("valid_from")
    whole = Window.partitionBy(key)
    path = F.expr(
        f"listagg(customer_segment, ' -> ') WITHIN GROUP (ORDER BY valid_from) OVER (PARTITION BY {key})"
    )
    return history.where(F.col(key).isNotNull()).select(
        key,
        "name",
        "country",
        "customer_segment",
        "valid_from",
        "valid_to",
        days_valid("valid_from", "valid_to", run_ts).cast("bigint").alias("days_valid"),
        condition_flag(F.col("valid_to").isNull()).alias("is_current_version"),
        F.row_number().over(ordered).cast("bigint").alias("version_number"),
        F.count(F.lit(1)).over(whole).cast("bigint").alias("total_versions"),
        F.min("valid_from").over(whole).alias("first_seen"),
        F.max("valid_from").over(whole).alias("last_changed"),
        path.alias("historical_versions"),
    )


def most_changed(analysis: DataFrame, k: int | None = 20, key: str = "customer_id") -> DataFrame:
    """Current versions by descending version count, then key; the first ``k``."""
    out = analysis.where(F.col("is_current_version")).orderBy(F.col("total_versions").desc(), F.col(key).asc())
    return out.limit(k) if k is not None else out


def _with_previous(history: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    w = Window.partitionBy(key).orderBy("valid_from")
    return history.select(
        "*",
        F.row_number().over(w).alias("_version"),
        *[F.lag(c).over(w).alias(f"_prev_{c}") for c in cols],
    )


def segment_transitions(history: DataFrame, key: str = "customer_id", col: str = "customer_segment") -> DataFrame:
    """Counts of moves between consecutive versions' values (NULL is a value)."""
    pairs = _with_previous(history, key, [col]).where(F.col("_version") > 1)
    return pairs.groupBy(F.col(f"_prev_{col}").alias("from_segment"), F.col(col).alias("to_segment")).agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct(key).alias("customers")
    )


def changes_between(history: DataFrame, start: Instant, end: Instant, key: str = "customer_id") -> DataFrame:
    """Versions opened in ``[start, end)`` that follow an earlier version of the key,
    with the previous and new segment and country."""
    # Versions at or after ``end`` never precede a kept one: drop them before the window.
    early = history.where(F.col("valid_from") < ts_lit(end))
    with_prev = _with_previous(early, key, ["customer_segment", "country"])
    return with_prev.where((F.col("_version") > 1) & (F.col("valid_from") >= ts_lit(start))).select(
        key,
        F.col("valid_from").alias("changed_at"),
        F.col("_prev_customer_segment").alias("previous_segment"),
        F.col("customer_segment").alias("new_segment"),
        F.col("_prev_country").alias("previous_country"),
        F.col("country").alias("new_country"),
    )


def integrity_check(history: DataFrame, key: str = "customer_id") -> DataFrame:
    """Per key: versions, open versions, empty or inverted intervals, and overlaps and
    gaps between consecutive versions. A sound history has at most one open version and
    zeros elsewhere."""
    w = Window.partitionBy(key).orderBy("valid_from")
    nxt = F.lead("valid_from").over(w)
    has_next = F.lead(F.lit(1)).over(w).isNotNull()
    vt, vf = F.col("valid_to"), F.col("valid_from")
    flagged = history.select(
        key,
        vt.isNull().alias("_open"),
        (vt.isNotNull() & (vt <= vf)).alias("_bad"),
        (has_next & (vt.isNull() | (vt > nxt))).alias("_overlap"),
        (has_next & vt.isNotNull() & (vt < nxt)).alias("_gap"),
    )
    return flagged.groupBy(key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if("_open").alias("open_versions"),
        F.count_if(F.coalesce(F.col("_bad"), F.lit(False))).alias("bad_intervals"),
        F.count_if(F.coalesce(F.col("_overlap"), F.lit(False))).alias("overlaps"),
        F.count_if(F.coalesce(F.col("_gap"), F.lit(False))).alias("gaps"),
    )


def disjoint_versions(history: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """The periods of each key and the version that counts in each.

    Where versions overlap, the one that started last counts. Every start and end of a
    version is a boundary; between two boundaries the valid versions don't change, so one
    sweep over a key's boundaries gives periods ``[since, until)`` that never overlap.
    """
    edges = history.select(key, F.col("valid_from").alias("since")).union(history.select(key, "valid_to").where("valid_to is not null"))
    following = F.lead("since").over(Window.partitionBy(key).orderBy("since"))
    periods = edges.distinct().withColumn("until", following)
    valid = (F.col("valid_from") <= F.col("since")) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("since")))
    last = F.max(F.struct("valid_from", *columns)).alias("version")
    return periods.join(history, key).where(valid).groupBy(key, "since", "until").agg(last)


def attach_version_as_of(
    facts: DataFrame,
    history: DataFrame,
    key: str,
    at: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Left-join each fact row to the key's version valid at ``at``, the last one if several are.

    The version's columns come as ``_v_<column>`` and its start as ``_v_from``. Periods of
    a key don't overlap, so no fact row repeats. The join is on the key and the period:
    adaptive execution splits a key with very many facts (the preserved left side) and
    broadcasts the history if it measures it as small.
    """
    v = disjoint_versions(history, key, columns).select(
        F.col(key).alias("_v_key"),
        "since",
        "until",
        F.col("version.valid_from").alias("_v_from"),
        *[F.col(f"version.{c}").alias(f"_v_{c}") for c in columns],
    )
    cond = (F.col(key) == F.col("_v_key")) & (F.col("since") <= at) & (F.col("until").isNull() | (F.col("until") > at))
    return facts.join(v, cond, "left").drop("_v_key", "since", "until")


def status_paths(order_rows: DataFrame, key: str = "order_id") -> DataFrame:
    """The statuses each order went through, oldest row first.

    One aggregation per order: the order's distinct rows (exact repeats once) are
    collected - a handful per order - and sorted by order_date (NULL first) then
    loaded_at, with the remaining columns as tie-breakers.
    """
    rest = [c for c in order_rows.columns if c not in (key, "order_date", "loaded_at", "order_status")]
    rows = F.array_sort(F.collect_set(F.struct("order_date", "loaded_at", "order_status", *rest)))
    agg = order_rows.groupBy(key).agg(rows.alias("_rows"))
    statuses = F.transform("_rows", lambda r: r["order_status"])
    present = F.filter(statuses, lambda s: s.isNotNull())
    return agg.select(
        key,
        F.size("_rows").cast("bigint").alias("row_versions"),
        F.when(F.size(present) > 0, F.array_join(present, " -> ")).alias("status_path"),
        F.col("_rows")[0]["order_status"].alias("first_status"),
        F.element_at("_rows", -1)["order_status"].alias("last_status"),
    )
