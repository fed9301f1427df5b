"""Column expressions for the lending rules.

Ratios that are rounded are computed with exact integer arithmetic, never
through floating point, so a value that lies exactly on a half rounds the
same way on every engine and at every scale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Estimated size up to which a join side is broadcast to every executor.
BROADCAST_MAX_BYTES = 32 * 1024 * 1024


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: str | Column = "first_name", last: str | Column = "last_name") -> Column:
    """First and last name joined by one space, exactly as stored.

    NULL when either part is NULL (string `+` semantics, not concat_ws).
    """
    return F.concat(col(first), F.lit(" "), col(last))


def month_of(d: str | Column) -> Column:
    """Calendar month of a date as 'yyyy-MM' text, which sorts correctly."""
    return F.date_format(col(d), "yyyy-MM")


def is_returned(status: str | Column = "status") -> Column:
    """True only for the exact status text 'returned'.

    A NULL status gives NULL, which filters and count_if treat as false; the
    plain comparison is pushed down to the Parquet scan.
    """
    return col(status) == F.lit("returned")


def is_late(return_date: str | Column = "return_date", due_date: str | Column = "due_date") -> Column:
    """Returned strictly after the due date; a NULL date counts as on time."""
    return F.coalesce(col(return_date) > col(due_date), F.lit(False))


def days_between(end: str | Column, start: str | Column) -> Column:
    """Whole days from start to end (negative when end precedes start)."""
    return F.datediff(col(end), col(start))


def zero_money() -> Column:
    """0.00 as DECIMAL(18,2): the value of a money total over nothing."""
    return F.lit(0).cast("decimal(18,2)")


def money(c: str | Column) -> Column:
    """Money total as DECIMAL(18,2)."""
    return col(c).cast("decimal(18,2)")


def _split_ratio(num: Column, den: Column, scale: int):
    """Sign, quotient and remainder of |num| * 10^scale / |den| in whole numbers."""
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    sign = (F.signum(n) * F.signum(d)).cast("long")
    scaled = (F.abs(n) * F.lit(10**scale).cast("decimal(38,0)")).cast("decimal(38,0)")
    ad = F.abs(d)
    r = F.pmod(scaled, ad).cast("decimal(38,0)")
    # (scaled - r) is an exact multiple of ad, so the decimal quotient is exact.
    q = ((scaled - r).cast("decimal(38,0)") / ad).cast("decimal(38,0)")
    return sign, q, r, ad


def ratio_half_up(num: Column, den: Column, scale: int) -> Column:
    """num / den rounded half away from zero to `scale` decimals, as a decimal.

    Exact: works on whole numbers only. NULL when den is 0 or NULL.
    """
    sign, q, r, ad = _split_ratio(num, den, scale)
    units = (F.when(r * 2 >= ad, q + 1).otherwise(q) * sign).cast("decimal(38,0)")
    value = units / F.lit(10**scale).cast("decimal(38,0)")
    return F.when(den.isNull() | (den == 0), F.lit(None)).otherwise(
        value.cast(f"decimal(38,{scale})")
    )


def ratio_half_even(num: Column, den: Column, scale: int) -> Column:
    """num / den rounded half to even to `scale` decimals, as a double.

    Exact: the half is decided on whole numbers. NULL when den is 0 or NULL.
    """
    sign, q, r, ad = _split_ratio(num, den, scale)
    up = (r * 2 > ad) | ((r * 2 == ad) & (F.pmod(q, F.lit(2)) == 1))
    units = (F.when(up, q + 1).otherwise(q) * sign).cast("decimal(38,0)")
    value = units.cast("double") / F.lit(float(10**scale))
    return F.when(den.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(value)


def pct_half_up(part: Column, whole: Column, scale: int = 2) -> Column:
    """100 * part / whole, rounded half away from zero, as DECIMAL(5,scale)."""
    return ratio_half_up(part * 100, whole, scale).cast(f"decimal(5,{scale})")


def pct_half_even(part: Column, whole: Column, scale: int) -> Column:
    """100 * part / whole, rounded half to even, as a double."""
    return ratio_half_even(part * 100, whole, scale)


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of a plan, from file sizes and statistics.

    Costs no job. For scans, filters, projections and aggregates over them
    the estimate is not below the true size of the result.
    """
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size if isinstance(size, int) else size.toString())


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark a side of a join for broadcast only after checking its size.

    Uses the optimizer's size estimate (no job runs); a side above `max_bytes`
    keeps the shuffle join that Catalyst and adaptive execution pick.
    """
    if estimated_bytes(df) <= max_bytes:
        return F.broadcast(df)
    return df
