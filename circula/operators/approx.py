"""One-pass estimates with stated error bounds.

* Distinct readers per month: HyperLogLog++ (`approx_count_distinct`), a
  built-in aggregate whose sketches are merged in partial aggregation, so a
  month's readers never meet in one task. Repeated loans rows do not change a
  count of distinct readers, so no deduplication pass is needed.
* Most-loaned titles: a frequent-items sketch (`approx_top_k`), also built in
  and merged in partial aggregation, so titles are never shuffled to be
  counted. With m tracked items a count is off by at most 3.5 / m of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circula.functions.columns import month_of
from circula.sources.tables import Lending

# Relative standard deviation of the HyperLogLog++ sketches (1%); the 5%
# bound on every month is five standard deviations.
DISTINCT_RSD = 0.01

# Items the frequent-items sketch keeps: errors stay below 0.0004 of all rows.
TRACKED_ITEMS = 10_000


def approx_monthly_active_readers(loans: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct readers borrowing in each month with a loan."""
    return (
        loans.groupBy(month_of("loan_date").alias("loan_month"))
        .agg(F.approx_count_distinct("reader_id", rsd).cast("long").alias("active_readers"))
        .orderBy("loan_month")
    )


EXACT_MONTHLY_ACTIVE_READERS_SQL = """
SELECT strftime(loan_date, '%Y-%m') AS loan_month, count(DISTINCT reader_id)::BIGINT AS active_readers
FROM loans GROUP BY 1 ORDER BY 1
"""


def frequent_items(items: DataFrame, column: str, n: int = 10, tracked: int = TRACKED_ITEMS) -> DataFrame:
    """item, count: the n most frequent values of a column, estimated in one pass. NULLs do not count."""
    top = items.where(F.col(column).isNotNull()).agg(
        F.call_function("approx_top_k", F.col(column), F.lit(n), F.lit(tracked)).alias("top"))
    return top.select(F.inline("top"))


def approx_top_books(lib: Lending, n: int = 10) -> DataFrame:
    """Estimated n most-loaned titles (times_loaned within 0.001 of all loans counted)."""
    loans = lib.distinct("loans", "book_id").join(lib.distinct("books", "title"), "book_id")
    return frequent_items(loans, "title", n).select(
        F.col("item").alias("title"), F.col("count").alias("times_loaned")).orderBy(F.desc("times_loaned"), "title")
