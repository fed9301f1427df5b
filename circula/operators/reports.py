"""The fourteen lending reports.

Each report counts distinct rows of the tables it reads. Two patterns keep
them scalable:

* Aggregate before joining. Loans are counted per book or per reader first
  (partial aggregation runs map-side, so a hot reader or book never lands in
  one task as raw rows), and only the per-key counts are joined to the
  dimension tables.
* Narrow deduplication. Distinct rows are taken on the key plus the columns
  a report needs, so the deduplicating shuffle carries only those columns.

Each report has a DuckDB SQL statement beside it, over views named after the
tables, that states the same result independently; the tests compare both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from circula.functions.columns import (
    broadcast_if_small,
    days_between,
    full_name,
    is_late,
    is_returned,
    month_of,
    pct_half_up,
    ratio_half_up,
)
from circula.schema import AS_OF
from circula.sources.tables import Lending


def loans_per_book(lib: Lending) -> DataFrame:
    """book_id, n_loans: distinct loans counted per book (orphans included)."""
    return lib.distinct("loans", "book_id").groupBy("book_id").agg(F.count("*").alias("n_loans"))


def loans_per_reader(lib: Lending) -> DataFrame:
    """reader_id, n_loans: distinct loans counted per reader (orphans included)."""
    return lib.distinct("loans", "reader_id").groupBy("reader_id").agg(F.count("*").alias("n_loans"))


def genre_names(lib: Lending) -> DataFrame:
    """genre_id, genre_name: the fixed genre list, broadcast after a size check."""
    return broadcast_if_small(lib.distinct("genres", "genre_name"))


def reader_names(lib: Lending) -> DataFrame:
    """reader_id, first_name, last_name, reader_name of distinct readers."""
    return lib.distinct("readers", "first_name", "last_name").withColumn("reader_name", full_name())


# --- top_books -------------------------------------------------------------

def top_books(lib: Lending, n: int = 10) -> DataFrame:
    """The n most-loaned titles; books sharing a title merge into one row."""
    titles = lib.distinct("books", "title").where(F.col("title").isNotNull())
    return (
        loans_per_book(lib)
        .join(titles, "book_id")
        .groupBy("title")
        .agg(F.sum("n_loans").alias("times_loaned"))
        .orderBy(F.desc("times_loaned"), F.asc("title"))
        .limit(n)
    )


TOP_BOOKS_SQL = """
WITH l AS (SELECT DISTINCT * FROM loans), b AS (SELECT DISTINCT * FROM books)
SELECT b.title, count(*)::BIGINT AS times_loaned
FROM l JOIN b ON l.book_id = b.book_id
WHERE b.title IS NOT NULL
GROUP BY b.title
ORDER BY times_loaned DESC, b.title
LIMIT 10
"""


# --- genre_popularity ------------------------------------------------------

def genre_popularity(lib: Lending) -> DataFrame:
    """Loans per genre name, most popular first; genres without loans left out."""
    books = lib.distinct("books", "genre_id")
    return (
        loans_per_book(lib)
        .join(books, "book_id")
        .groupBy("genre_id")
        .agg(F.sum("n_loans").alias("n_loans"))
        .join(genre_names(lib), "genre_id")
        .groupBy("genre_name")
        .agg(F.sum("n_loans").cast("long").alias("total_loans"))
        .orderBy(F.desc("total_loans"), F.asc("genre_name"))
    )


GENRE_POPULARITY_SQL = """
WITH l AS (SELECT DISTINCT * FROM loans), b AS (SELECT DISTINCT * FROM books),
     g AS (SELECT DISTINCT * FROM genres)
SELECT g.genre_name, count(*)::BIGINT AS total_loans
FROM l JOIN b ON l.book_id = b.book_id JOIN g ON b.genre_id = g.genre_id
GROUP BY g.genre_name
ORDER BY total_loans DESC, g.genre_name
"""


# --- top_readers -----------------------------------------------------------

def top_readers(lib: Lending, n: int = 10) -> DataFrame:
    """The n most active readers by id, with names; namesakes stay apart."""
    return (
        loans_per_reader(lib)
        .join(reader_names(lib), "reader_id")
        .select("reader_id", "reader_name", F.col("n_loans").alias("total_loans"))
        .orderBy(F.desc("total_loans"), F.asc("reader_id"))
        .limit(n)
    )


TOP_READERS_SQL = """
WITH l AS (SELECT DISTINCT * FROM loans), r AS (SELECT DISTINCT * FROM readers)
SELECT r.reader_id, r.first_name || ' ' || r.last_name AS reader_name,
       count(*)::BIGINT AS total_loans
FROM l JOIN r ON l.reader_id = r.reader_id
GROUP BY r.reader_id, r.first_name, r.last_name
ORDER BY total_loans DESC, r.reader_id
LIMIT 10
"""


# --- overdue_rate ----------------------------------------------------------

def returned_loan_rows(lib: Lending, *columns: str) -> DataFrame:
    """Distinct loans whose status is exactly 'returned', narrowed to `columns`."""
    cols = {"status", *columns}
    return lib.distinct("loans", *sorted(cols)).where(is_returned())


def overdue_rate(lib: Lending) -> DataFrame:
    """Late share of returned loans as a DECIMAL(5,2) percentage, half up."""
    agg = returned_loan_rows(lib, "return_date", "due_date").agg(
        F.count_if(is_late()).alias("overdue_count"),
        F.count("*").alias("returned_total"),
    )
    return agg.select(
        "overdue_count",
        "returned_total",
        pct_half_up(F.col("overdue_count"), F.col("returned_total")).alias("overdue_pct"),
    )


OVERDUE_RATE_SQL = """
WITH l AS (SELECT DISTINCT * FROM loans WHERE status = 'returned'),
c AS (SELECT count(*) FILTER (WHERE return_date > due_date)::BIGINT AS a,
             count(*)::BIGINT AS b FROM l)
SELECT a AS overdue_count, b AS returned_total,
       CASE WHEN b = 0 THEN NULL
            ELSE (((20000 * a + b) // (2 * b))::DECIMAL(38,0) / 100)::DECIMAL(5,2) END AS overdue_pct
FROM c
"""


# --- avg_days_held ---------------------------------------------------------

def avg_days_held(lib: Lending) -> DataFrame:
    """Mean days held over returned loans, truncated toward zero like SQL's integer AVG."""
    d = returned_loan_rows(lib, "loan_date", "return_date").where(F.col("return_date").isNotNull())
    agg = d.agg(
        F.sum(days_between("return_date", "loan_date")).alias("s"),
        F.count("*").alias("c"),
    )
    return agg.select(F.when(F.col("c") > 0, F.expr("s div c")).cast("int").alias("avg_days_held"))


AVG_DAYS_HELD_SQL = """
WITH l AS (SELECT DISTINCT * FROM loans WHERE status = 'returned' AND return_date IS NOT NULL),
c AS (SELECT sum(return_date - loan_date)::BIGINT AS s, count(*)::BIGINT AS n FROM l)
SELECT CASE WHEN n = 0 THEN NULL ELSE (sign(s) * (abs(s) // n))::INTEGER END AS avg_days_held FROM c
"""


# --- monthly_loans ---------------------------------------------------------

def monthly_loans(lib: Lending) -> DataFrame:
    """Loans per calendar month of the loan date, any status, in month order."""
    return (
        lib.distinct("loans", "loan_date")
        .groupBy(month_of("loan_date").alias("loan_month"))
        .agg(F.count("*").alias("loans_count"))
        .orderBy("loan_month")
    )


MONTHLY_LOANS_SQL = """
WITH l AS (SELECT DISTINCT * FROM loans)
SELECT strftime(loan_date, '%Y-%m') AS loan_month, count(*)::BIGINT AS loans_count
FROM l GROUP BY 1 ORDER BY 1
"""


# --- never_loaned_books ----------------------------------------------------

def never_loaned_books(lib: Lending) -> DataFrame:
    """Books no loan refers to; each book keeps its own row."""
    lent = lib.loans.select("book_id").distinct()
    return (
        lib.distinct("books", "title", "publish_year")
        .join(lent, "book_id", "left_anti")
        .select("title", "publish_year")
    )


NEVER_LOANED_BOOKS_SQL = """
WITH b AS (SELECT DISTINCT * FROM books)
SELECT b.title, b.publish_year FROM b
WHERE NOT EXISTS (SELECT 1 FROM loans l WHERE l.book_id = b.book_id)
"""


# --- unpaid_fines ----------------------------------------------------------

def unpaid_fines_per_reader(lib: Lending) -> DataFrame:
    """reader_id, unpaid: unpaid distinct fines summed per reader of their loan."""
    fines = lib.distinct("fines", "loan_id", "amount", "paid").where(F.col("paid") == F.lit(False))
    per_loan = fines.groupBy("loan_id").agg(F.sum("amount").alias("unpaid"))
    return (
        per_loan.join(lib.distinct("loans", "reader_id"), "loan_id")
        .groupBy("reader_id")
        .agg(F.sum("unpaid").alias("unpaid"))
    )


def unpaid_fines(lib: Lending) -> DataFrame:
    """Unpaid fines per (first name, last name) pair; namesakes merge."""
    return (
        unpaid_fines_per_reader(lib)
        .join(reader_names(lib), "reader_id")
        .groupBy("first_name", "last_name")
        .agg(F.sum("unpaid").cast("decimal(18,2)").alias("unpaid_fines"))
        .select(full_name().alias("reader_name"), "unpaid_fines")
        .orderBy(F.desc("unpaid_fines"), F.asc("reader_name"))
    )


UNPAID_FINES_SQL = """
WITH f AS (SELECT DISTINCT * FROM fines WHERE paid = false),
     l AS (SELECT DISTINCT * FROM loans), r AS (SELECT DISTINCT * FROM readers)
SELECT r.first_name || ' ' || r.last_name AS reader_name,
       sum(f.amount)::DECIMAL(18,2) AS unpaid_fines
FROM f JOIN l ON f.loan_id = l.loan_id JOIN r ON l.reader_id = r.reader_id
GROUP BY r.first_name, r.last_name
ORDER BY unpaid_fines DESC, reader_name
"""


# --- publisher_book_counts -------------------------------------------------

def publisher_book_counts(lib: Lending) -> DataFrame:
    """Book rows (not copies) per publisher name; equal names merge."""
    publishers = broadcast_if_small(lib.distinct("publishers", "publisher_name"))
    return (
        lib.distinct("books", "publisher_id")
        .groupBy("publisher_id")
        .agg(F.count("*").alias("n"))
        .join(publishers, "publisher_id")
        .groupBy("publisher_name")
        .agg(F.sum("n").cast("long").alias("books_count"))
        .orderBy(F.desc("books_count"), F.asc("publisher_name"))
    )


PUBLISHER_BOOK_COUNTS_SQL = """
WITH b AS (SELECT DISTINCT * FROM books)
SELECT p.publisher_name, count(*)::BIGINT AS books_count
FROM b JOIN publishers p ON b.publisher_id = p.publisher_id
GROUP BY p.publisher_name
ORDER BY books_count DESC, p.publisher_name
"""


# --- monthly_reader_rank ---------------------------------------------------

def monthly_reader_rank(lib: Lending) -> DataFrame:
    """Rank every active reader within each month; ties share a rank, then gaps.

    The rank of a count c is 1 + the number of readers with a count above c,
    so it is computed from the per-month histogram of counts (a few rows per
    month) and joined back, instead of sorting every reader of a month in a
    single window task.
    """
    per = (
        lib.distinct("loans", "reader_id", "loan_date")
        .groupBy("reader_id", month_of("loan_date").alias("loan_month"))
        .agg(F.count("*").alias("loans_in_month"))
        .join(reader_names(lib).select("reader_id", "reader_name"), "reader_id")
    )
    hist = per.groupBy("loan_month", "loans_in_month").agg(F.count("*").alias("readers_at"))
    above = Window.partitionBy("loan_month").orderBy(F.desc("loans_in_month")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = hist.select(
        rank_key().alias("rank_key"),
        (F.coalesce(F.sum("readers_at").over(above), F.lit(0)) + 1).cast("int").alias("rank_in_month"),
    )
    # The ranks are broadcast, so the readers stay where they are. A month with n
    # loans has fewer than sqrt(2 * n) different counts, as these add up to n at most.
    return (
        per.withColumn("rank_key", rank_key()).join(F.broadcast(ranks), "rank_key")
        .select("reader_name", "loan_month", "loans_in_month", "rank_in_month")
        .orderBy("loan_month", "rank_in_month")
    )


def rank_key() -> F.Column:
    """One join key for a (month, count) pair."""
    return F.concat_ws("|", F.col("loan_month"), F.col("loans_in_month").cast("string"))


MONTHLY_READER_RANK_SQL = """
WITH l AS (SELECT DISTINCT * FROM loans), r AS (SELECT DISTINCT * FROM readers),
m AS (SELECT r.reader_id, r.first_name || ' ' || r.last_name AS reader_name,
             strftime(l.loan_date, '%Y-%m') AS loan_month, count(*)::BIGINT AS loans_in_month
      FROM l JOIN r ON l.reader_id = r.reader_id
      GROUP BY r.reader_id, r.first_name, r.last_name, loan_month)
SELECT reader_name, loan_month, loans_in_month,
       (rank() OVER (PARTITION BY loan_month ORDER BY loans_in_month DESC))::INTEGER AS rank_in_month
FROM m ORDER BY loan_month, rank_in_month
"""


# --- cumulative_loans ------------------------------------------------------

def cumulative_loans(lib: Lending) -> DataFrame:
    """Monthly loan counts with a running total in calendar order.

    The window has no partition key, but it runs over one row per month, so
    its size follows the date span, not the data volume.
    """
    w = Window.orderBy("loan_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        monthly_loans(lib)
        .withColumn("running_total", F.sum("loans_count").over(w).cast("long"))
        .orderBy("loan_month")
    )


CUMULATIVE_LOANS_SQL = """
WITH l AS (SELECT DISTINCT * FROM loans),
m AS (SELECT strftime(loan_date, '%Y-%m') AS loan_month, count(*)::BIGINT AS loans_count FROM l GROUP BY 1)
SELECT loan_month, loans_count,
       (sum(loans_count) OVER (ORDER BY loan_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT
       AS running_total
FROM m ORDER BY loan_month
"""


# --- reader_tenure_segments ------------------------------------------------

# Tenure band labels (Russian, as the reports print them), shortest first.
TENURE_SEGMENTS = ("до 6 мес", "6-12 мес", "1-2 года", "более 2 лет")
# Upper bounds in days of the first three bands.
TENURE_BOUNDS = (180, 365, 730)


def tenure_segment(days) -> F.Column:
    """Band of a day count; future dates fall in the first band, NULL in the last."""
    expr = F.when(days < TENURE_BOUNDS[0], TENURE_SEGMENTS[0])
    expr = expr.when(days < TENURE_BOUNDS[1], TENURE_SEGMENTS[1])
    expr = expr.when(days < TENURE_BOUNDS[2], TENURE_SEGMENTS[2])
    return expr.otherwise(TENURE_SEGMENTS[3])


def reader_tenure_segments(lib: Lending, as_of: dt.date = AS_OF) -> DataFrame:
    """Readers counted by how long ago they registered, as of a day."""
    days = days_between(F.lit(as_of), "registration_date")
    return (
        lib.distinct("readers", "registration_date")
        .groupBy(tenure_segment(days).alias("registration_segment"))
        .agg(F.count("*").alias("readers_count"))
        .orderBy(F.desc("readers_count"), F.asc("registration_segment"))
    )


READER_TENURE_SEGMENTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM readers),
s AS (SELECT CASE WHEN DATE '2026-08-05' - registration_date < 180 THEN 'до 6 мес'
                  WHEN DATE '2026-08-05' - registration_date < 365 THEN '6-12 мес'
                  WHEN DATE '2026-08-05' - registration_date < 730 THEN '1-2 года'
                  ELSE 'более 2 лет' END AS registration_segment FROM r)
SELECT registration_segment, count(*)::BIGINT AS readers_count FROM s
GROUP BY 1 ORDER BY readers_count DESC, registration_segment
"""


# --- reliable_readers ------------------------------------------------------

def reliable_readers(lib: Lending) -> DataFrame:
    """Readers with at least one return and none late; counts returned loans only."""
    per = (
        returned_loan_rows(lib, "reader_id", "return_date", "due_date")
        .groupBy("reader_id")
        .agg(F.count("*").alias("total_loans"), F.count_if(is_late()).alias("late"))
        .where(F.col("late") == 0)
    )
    return (
        per.join(reader_names(lib), "reader_id")
        .select("reader_id", "reader_name", "total_loans")
        .orderBy(F.desc("total_loans"), F.asc("reader_id"))
    )


RELIABLE_READERS_SQL = """
WITH l AS (SELECT DISTINCT * FROM loans WHERE status = 'returned'), r AS (SELECT DISTINCT * FROM readers)
SELECT r.reader_id, r.first_name || ' ' || r.last_name AS reader_name, count(*)::BIGINT AS total_loans
FROM l JOIN r ON l.reader_id = r.reader_id
GROUP BY r.reader_id, r.first_name, r.last_name
HAVING count(*) FILTER (WHERE l.return_date > l.due_date) = 0
ORDER BY total_loans DESC, r.reader_id
"""


# --- avg_fine_by_genre -----------------------------------------------------

def avg_fine_by_genre(lib: Lending) -> DataFrame:
    """Mean and number of fines per genre name, paid or not, highest mean first.

    Fines are summed per book before the book and genre joins, and the mean
    is taken from exact sums and counts, rounded half up to 6 decimals.
    """
    per_book = (
        lib.distinct("fines", "loan_id", "amount")
        .join(lib.distinct("loans", "book_id"), "loan_id")
        .groupBy("book_id")
        .agg(F.sum("amount").alias("s"), F.count("*").alias("c"))
    )
    per_genre = (
        per_book.join(lib.distinct("books", "genre_id"), "book_id")
        .groupBy("genre_id")
        .agg(F.sum("s").alias("s"), F.sum("c").alias("c"))
        .join(genre_names(lib), "genre_id")
        .groupBy("genre_name")
        .agg(F.sum("s").alias("s"), F.sum("c").alias("c"))
    )
    return per_genre.select(
        "genre_name",
        ratio_half_up(F.col("s") * 100, F.col("c") * 100, 6).cast("decimal(14,6)").alias("avg_fine_amount"),
        F.col("c").cast("long").alias("fines_count"),
    ).orderBy(F.desc("avg_fine_amount"), F.asc("genre_name"))


AVG_FINE_BY_GENRE_SQL = """
WITH f AS (SELECT DISTINCT * FROM fines), l AS (SELECT DISTINCT * FROM loans),
     b AS (SELECT DISTINCT * FROM books), g AS (SELECT DISTINCT * FROM genres),
j AS (SELECT g.genre_name, (sum(f.amount) * 100)::HUGEINT AS cents, count(*)::HUGEINT AS n
      FROM f JOIN l ON f.loan_id = l.loan_id JOIN b ON l.book_id = b.book_id JOIN g ON b.genre_id = g.genre_id
      GROUP BY g.genre_name)
SELECT genre_name,
       ((sign(cents) * ((abs(cents) * 20000 + n) // (2 * n)))::DECIMAL(38,0) / 1000000)::DECIMAL(14,6)
       AS avg_fine_amount,
       n::BIGINT AS fines_count
FROM j ORDER BY avg_fine_amount DESC, genre_name
"""
