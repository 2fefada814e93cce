"""Column expressions shared by the marts and the history jobs.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martworks.session import ts_lit

# Order value tiers: amount thresholds and labels.
HIGH_VALUE, MEDIUM_VALUE, LOW_VALUE = "High Value", "Medium Value", "Low Value"
# Customer tiers on lifetime revenue.
VIP, REGULAR, NEW = "VIP", "Regular", "New"
# Status values the marts count.
COMPLETED, PENDING = "Completed", "Pending"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def order_value_tier(amount: str | Column = "amount", high: float = 200, medium: float = 100) -> Column:
    """``High Value`` at or above ``high``, ``Medium Value`` at or above ``medium``,
    otherwise ``Low Value``, NULL amounts included."""
    a = _col(amount)
    return (
        F.when(a >= F.lit(high), F.lit(HIGH_VALUE))
        .when(a >= F.lit(medium), F.lit(MEDIUM_VALUE))
        .otherwise(F.lit(LOW_VALUE))
    )


def customer_tier(revenue: str | Column = "total_revenue", vip: float = 500, regular: float = 200) -> Column:
    """``VIP`` at or above ``vip``, ``Regular`` at or above ``regular``, otherwise ``New``
    (NULL revenue included)."""
    r = _col(revenue)
    return (
        F.when(r >= F.lit(vip), F.lit(VIP))
        .when(r >= F.lit(regular), F.lit(REGULAR))
        .otherwise(F.lit(NEW))
    )


def condition_flag(cond: Column, as_int: bool = False) -> Column:
    """A never-NULL flag: a bare comparison would leak NULL for NULL inputs."""
    if as_int:
        return F.when(cond, F.lit(1)).otherwise(F.lit(0))
    return F.when(cond, F.lit(True)).otherwise(F.lit(False))


def date_parts(d: str | Column, prefix: str) -> dict[str, Column]:
    """Year, month and day of a date as ``<prefix>_year``, ``_month`` and ``_day``."""
    c = _col(d)
    return {
        f"{prefix}_year": F.year(c),
        f"{prefix}_month": F.month(c),
        f"{prefix}_day": F.dayofmonth(c),
    }


def days_since(later: str | Column, earlier: str | Column) -> Column:
    """Signed whole-date difference ``later - earlier``; NULL if either is NULL."""
    return F.datediff(_col(later), _col(earlier))


def whole_days_elapsed(start: str | Column, end: str | Column) -> Column:
    """Complete days from ``start`` to ``end``: 23:00 to 01:00 the next day is 0."""
    return F.timestamp_diff("DAY", _col(start), _col(end))


def days_valid(valid_from: str | Column, valid_to: str | Column, run_ts) -> Column:
    """Days a version lasted; an open version runs until the run time."""
    return whole_days_elapsed(valid_from, F.coalesce(_col(valid_to), ts_lit(run_ts)))


def midnight(d: str | Column) -> Column:
    """Midnight of a date as ``timestamp_ntz``; NULL for a NULL date."""
    return _col(d).cast("timestamp_ntz")


def rounded_mean(c: str | Column, scale: int = 2) -> Column:
    """Mean of a decimal column with at most ``scale`` decimals, rounded half away from zero once.

    ``avg`` already rounds, so rounding its result can move a mean across a half. Here
    the division is one of whole numbers.
    """
    whole = "decimal(38,0)"
    total, rows = F.sum(c), F.count(c).cast(whole)
    units = (F.abs(total) * 10**scale).cast(whole)
    mean = F.call_function("div", (units * 2 + rows).cast(whole), F.nullif(rows * 2, F.lit(0)).cast(whole))
    return (F.when(total < 0, -mean).otherwise(mean).cast("decimal(24,0)") / 10**scale).cast(f"decimal(24,{scale})")


def safe_ratio(num: Column, den: Column, scale: int = 2) -> Column:
    """Rounded quotient; NULL when the divisor is 0 (never a division error)."""
    return F.round(num / F.nullif(den, F.lit(0)), scale)


def project_columns(df, mapping: dict[str, str]):
    """Select and rename: ``{source_column: output_name}``, in the mapping's order."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def placeholder_columns(df, today):
    """The literal model's constants: empty email, segment ``Standard``, category
    ``General``, status ``Completed``, and both dates set to ``today``."""
    from martworks.session import date_lit

    day = date_lit(today)
    return df.withColumns(
        {
            "email": F.lit(""),
            "customer_segment": F.lit("Standard"),
            "order_date": day,
            "signup_date": day,
            "product_category": F.lit("General"),
            "order_status": F.lit(COMPLETED),
        }
    )


def with_orders_only(df, order_key: str = "order_id"):
    """Drop rows without an order (customers kept by an outer join)."""
    return df.where(F.col(order_key).isNotNull())
