"""How demand develops: days on which a book ran out, and readers who keep borrowing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from circula.functions.columns import days_between, pct_half_up
from circula.schema import AS_OF
from circula.sources.tables import Lending

FIRST_DAY = dt.date(2024, 8, 6)


def book_shortages(lib: Lending, first_day: dt.date = FIRST_DAY, last_day: dt.date = AS_OF) -> DataFrame:
    """Books of which every copy was out on some day of a period, both ends included.

    A loan takes a copy from its loan date until the day before its return.
    Loans are reduced to changes per book and day before the running total, so
    a much-lent book brings one row per day at most, not one per loan.
    """
    after = last_day + dt.timedelta(days=1)
    taken = F.greatest("loan_date", F.lit(first_day))
    back = F.least(F.coalesce("return_date", F.lit(after)), F.lit(after))
    changes = (
        lib.distinct("loans", "book_id", "loan_date", "return_date")
        .select("book_id", taken.alias("taken"), back.alias("back")).where("taken < back")
        .select("book_id", F.inline(F.array(
            F.struct(F.col("taken").alias("day"), F.lit(1).alias("change")),
            F.struct(F.col("back").alias("day"), F.lit(-1).alias("change")))))
        .groupBy("book_id", "day").agg(F.sum("change").alias("change"))
    )
    days = Window.partitionBy("book_id").orderBy("day")
    levels = changes.select(
        "book_id", F.sum("change").over(days).alias("out"), days_between(F.lead("day").over(days), "day").alias("lasted"))
    books = lib.distinct("books", "title", "total_copies").where(F.col("total_copies").isNotNull())
    short = (F.col("out") >= 1) & (F.col("out") >= F.col("total_copies"))
    return (
        levels.join(books, "book_id").groupBy("book_id", "title", "total_copies")
        .agg(F.coalesce(F.sum(F.when(short, F.col("lasted"))), F.lit(0)).cast("int").alias("shortage_days"),
             F.max("out").alias("peak_out"))
        .where("shortage_days > 0")
        .orderBy(F.desc("shortage_days"), "book_id")
    )


BOOK_SHORTAGES_SQL = """
WITH l AS (SELECT DISTINCT loan_id, book_id, loan_date, return_date FROM loans),
d AS (SELECT book_id, unnest(generate_series(greatest(loan_date, DATE '2024-08-06')::TIMESTAMP,
             least(coalesce(return_date - 1, DATE '2026-08-05'), DATE '2026-08-05')::TIMESTAMP, INTERVAL 1 DAY)) AS day FROM l),
o AS (SELECT book_id, day, count(*)::BIGINT AS n FROM d GROUP BY 1, 2),
b AS (SELECT DISTINCT book_id, title, total_copies FROM books WHERE total_copies IS NOT NULL)
SELECT book_id, title, total_copies, (count(*) FILTER (WHERE n >= total_copies))::INTEGER AS shortage_days, max(n) AS peak_out
FROM o JOIN b USING (book_id) GROUP BY 1, 2, 3 HAVING count(*) FILTER (WHERE n >= total_copies) > 0
ORDER BY shortage_days DESC, book_id
"""


def reader_retention(loans: DataFrame) -> DataFrame:
    """Active readers by month of first loan and months since, with their share of the cohort.

    A reader is reduced to the set of months with a loan before anything else,
    which is one small array however many loans there are.
    """
    month = F.year("loan_date") * 12 + F.month("loan_date") - 1
    first = F.array_min("months")
    active = (
        loans.groupBy("reader_id").agg(F.collect_set(month).alias("months"))
        .select(first.alias("first"), F.explode(F.transform("months", lambda m: m - first)).alias("months_since"))
        .groupBy("first", "months_since").agg(F.count("*").alias("active_readers"))
    )
    everyone = F.max(F.when(F.col("months_since") == 0, F.col("active_readers"))).over(Window.partitionBy("first"))
    return active.select(
        F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1).alias("cohort_month"),
        "months_since", "active_readers", pct_half_up(F.col("active_readers"), everyone).alias("retained_pct"),
    ).orderBy("cohort_month", "months_since")


READER_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT reader_id, date_trunc('month', loan_date)::DATE AS month FROM loans),
f AS (SELECT reader_id, min(month) AS first FROM m GROUP BY 1),
s AS (SELECT first, count(*)::BIGINT AS everyone FROM f GROUP BY 1),
a AS (SELECT first, date_diff('month', first, month)::INTEGER AS months_since, count(*)::BIGINT AS active_readers
      FROM m JOIN f USING (reader_id) GROUP BY 1, 2)
SELECT strftime(first, '%Y-%m') AS cohort_month, months_since, active_readers,
       (((20000 * active_readers + everyone) // (2 * everyone))::DECIMAL(38,0) / 100)::DECIMAL(5,2) AS retained_pct
FROM a JOIN s USING (first) ORDER BY 1, 2
"""
