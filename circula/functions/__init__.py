"""Column expressions shared by the lending operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from circula.functions.columns import (
    broadcast_if_small,
    days_between,
    full_name,
    is_late,
    is_returned,
    month_of,
    money,
    pct_half_up,
)

__all__ = [
    "broadcast_if_small",
    "days_between",
    "full_name",
    "is_late",
    "is_returned",
    "month_of",
    "money",
    "pct_half_up",
]
