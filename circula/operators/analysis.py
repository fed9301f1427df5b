"""Further lending analyses: per-genre views, account summaries, reconciliation.

Same patterns as the reports: count distinct loans per key before joining
dimensions, and take top-n per group with a row-number filter, which Spark
plans as a partial per-group limit before the shuffle, so each group sends at
most n rows per map task instead of all of its rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from circula.functions.columns import broadcast_if_small, days_between, full_name, is_late, is_returned, month_of
from circula.functions.columns import pct_half_up, zero_money
from circula.operators.reports import genre_names, loans_per_book, reader_names, tenure_segment
from circula.operators.rules import assess_fines
from circula.schema import AS_OF
from circula.sources.tables import Lending



def book_genres(lib: Lending) -> DataFrame:
    """book_id, genre_name of distinct books whose genre exists."""
    return lib.distinct("books", "genre_id").join(genre_names(lib), "genre_id").select("book_id", "genre_name")


# --- monthly_overdue_rate --------------------------------------------------

def monthly_overdue_rate(lib: Lending) -> DataFrame:
    """Late share of returned loans for each month of the loan date."""
    return (
        lib.distinct("loans", "status", "loan_date", "return_date", "due_date")
        .where(is_returned())
        .groupBy(month_of("loan_date").alias("loan_month"))
        .agg(F.count("*").alias("returned_total"), F.count_if(is_late()).alias("overdue_count"))
        .select(
            "loan_month",
            "returned_total",
            "overdue_count",
            pct_half_up(F.col("overdue_count"), F.col("returned_total")).alias("overdue_pct"),
        )
        .orderBy("loan_month")
    )


MONTHLY_OVERDUE_RATE_SQL = """
WITH l AS (SELECT DISTINCT * FROM loans WHERE status = 'returned'),
c AS (SELECT strftime(loan_date, '%Y-%m') AS loan_month, count(*)::BIGINT AS b,
             (count(*) FILTER (WHERE return_date > due_date))::BIGINT AS a FROM l GROUP BY 1)
SELECT loan_month, b AS returned_total, a AS overdue_count,
       (((20000 * a + b) // (2 * b))::DECIMAL(38,0) / 100)::DECIMAL(5,2) AS overdue_pct
FROM c ORDER BY loan_month
"""


# --- monthly_fines_issued --------------------------------------------------

def monthly_fines_issued(fines: DataFrame) -> DataFrame:
    """Fines per month issued: count, amount and unpaid amount (NULL month first)."""
    return (
        fines.select("fine_id", "amount", "issued_date", "paid")
        .distinct()
        .groupBy(month_of("issued_date").alias("issued_month"))
        .agg(
            F.count("*").alias("fines_count"),
            F.sum("amount").cast("decimal(18,2)").alias("issued_amount"),
            F.coalesce(F.sum(F.when(F.col("paid") == F.lit(False), F.col("amount"))), zero_money())
            .cast("decimal(18,2)")
            .alias("unpaid_amount"),
        )
        .orderBy(F.asc_nulls_first("issued_month"))
    )


MONTHLY_FINES_ISSUED_SQL = """
WITH f AS (SELECT DISTINCT * FROM fines)
SELECT strftime(issued_date, '%Y-%m') AS issued_month, count(*)::BIGINT AS fines_count,
       sum(amount)::DECIMAL(18,2) AS issued_amount,
       coalesce(sum(amount) FILTER (WHERE paid = false), 0)::DECIMAL(18,2) AS unpaid_amount
FROM f GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


# --- reader_account_summary ------------------------------------------------

def reader_account_summary(lib: Lending) -> DataFrame:
    """One row per reader: loans, late returns, open loans and unpaid fines."""
    loans = lib.distinct("loans", "reader_id", "status", "return_date", "due_date")
    per_reader = loans.groupBy("reader_id").agg(
        F.count("*").alias("loans_count"),
        F.count_if(is_returned() & is_late()).alias("late_returns"),
        F.count_if(F.col("return_date").isNull()).alias("open_loans"),
    )
    unpaid = (
        lib.distinct("fines", "loan_id", "amount", "paid")
        .where(F.col("paid") == F.lit(False))
        .groupBy("loan_id")
        .agg(F.sum("amount").alias("unpaid"))
        .join(loans.select("loan_id", "reader_id"), "loan_id")
        .groupBy("reader_id")
        .agg(F.sum("unpaid").alias("unpaid_amount"))
    )
    return (
        reader_names(lib)
        .join(per_reader, "reader_id", "left")
        .join(unpaid, "reader_id", "left")
        .select(
            "reader_id",
            "reader_name",
            F.coalesce("loans_count", F.lit(0)).cast("long").alias("loans_count"),
            F.coalesce("late_returns", F.lit(0)).cast("long").alias("late_returns"),
            F.coalesce("open_loans", F.lit(0)).cast("long").alias("open_loans"),
            F.coalesce("unpaid_amount", zero_money()).cast("decimal(18,2)").alias("unpaid_amount"),
        )
    )


READER_ACCOUNT_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT * FROM readers), l AS (SELECT DISTINCT * FROM loans),
f AS (SELECT DISTINCT * FROM fines WHERE paid = false),
a AS (SELECT reader_id, count(*) AS n,
             count(*) FILTER (WHERE status = 'returned' AND return_date > due_date) AS late,
             count(*) FILTER (WHERE return_date IS NULL) AS open FROM l GROUP BY 1),
u AS (SELECT l.reader_id, sum(f.amount) AS s FROM f JOIN l ON f.loan_id = l.loan_id GROUP BY 1)
SELECT r.reader_id, r.first_name || ' ' || r.last_name AS reader_name,
       coalesce(a.n, 0)::BIGINT AS loans_count, coalesce(a.late, 0)::BIGINT AS late_returns,
       coalesce(a.open, 0)::BIGINT AS open_loans, coalesce(u.s, 0)::DECIMAL(18,2) AS unpaid_amount
FROM r LEFT JOIN a ON r.reader_id = a.reader_id LEFT JOIN u ON r.reader_id = u.reader_id
"""


# --- book_circulation_summary ----------------------------------------------

def book_circulation_summary(lib: Lending) -> DataFrame:
    """One row per book, lent or not: copies, times lent and loans still out."""
    per_book = lib.distinct("loans", "book_id", "return_date").groupBy("book_id").agg(
        F.count("*").alias("times_loaned"),
        F.count_if(F.col("return_date").isNull()).alias("out_now"),
    )
    return (
        lib.distinct("books", "title", "total_copies")
        .join(per_book, "book_id", "left")
        .select(
            "book_id",
            "title",
            "total_copies",
            F.coalesce("times_loaned", F.lit(0)).cast("long").alias("times_loaned"),
            F.coalesce("out_now", F.lit(0)).cast("long").alias("out_now"),
        )
    )


BOOK_CIRCULATION_SUMMARY_SQL = """
WITH b AS (SELECT DISTINCT * FROM books), l AS (SELECT DISTINCT * FROM loans),
a AS (SELECT book_id, count(*) AS n, count(*) FILTER (WHERE return_date IS NULL) AS o FROM l GROUP BY 1)
SELECT b.book_id, b.title, b.total_copies, coalesce(a.n, 0)::BIGINT AS times_loaned,
       coalesce(a.o, 0)::BIGINT AS out_now
FROM b LEFT JOIN a ON b.book_id = a.book_id
"""


# --- author_popularity -----------------------------------------------------

def author_popularity(lib: Lending) -> DataFrame:
    """Loans per author id, most-read first; namesakes stay apart."""
    authors = lib.distinct("authors", "first_name", "last_name").select(
        "author_id", full_name().alias("author_name")
    )
    return (
        loans_per_book(lib)
        .join(lib.distinct("books", "author_id"), "book_id")
        .groupBy("author_id")
        .agg(F.sum("n_loans").alias("total_loans"))
        .join(authors, "author_id")
        .select("author_id", "author_name", F.col("total_loans").cast("long").alias("total_loans"))
        .orderBy(F.desc("total_loans"), F.asc("author_id"))
    )


AUTHOR_POPULARITY_SQL = """
WITH l AS (SELECT DISTINCT * FROM loans), b AS (SELECT DISTINCT * FROM books), a AS (SELECT DISTINCT * FROM authors)
SELECT a.author_id, a.first_name || ' ' || a.last_name AS author_name, count(*)::BIGINT AS total_loans
FROM l JOIN b ON l.book_id = b.book_id JOIN a ON b.author_id = a.author_id
GROUP BY a.author_id, a.first_name, a.last_name
ORDER BY total_loans DESC, a.author_id
"""


# --- current_overdue_loans -------------------------------------------------

def current_overdue_loans(loans: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Loans still out and due strictly before as_of, whatever their stored status."""
    return (
        loans.select("loan_id", "reader_id", "book_id", "due_date", "return_date")
        .where(F.col("return_date").isNull() & (F.col("due_date") < F.lit(as_of)))
        .distinct()
        .select(
            "loan_id", "reader_id", "book_id", "due_date",
            days_between(F.lit(as_of), "due_date").alias("days_overdue"),
        )
    )


CURRENT_OVERDUE_LOANS_SQL = """
SELECT loan_id, reader_id, book_id, due_date, (DATE '2026-08-05' - due_date)::INTEGER AS days_overdue
FROM (SELECT DISTINCT * FROM loans) WHERE return_date IS NULL AND due_date < DATE '2026-08-05'
"""


# --- namesake_readers ------------------------------------------------------

def namesake_readers(lib: Lending) -> DataFrame:
    """Reader names held by two or more reader ids, with their loan counts."""
    named = reader_names(lib).where(F.col("reader_name").isNotNull())
    per_reader = lib.distinct("loans", "reader_id").groupBy("reader_id").agg(F.count("*").alias("n"))
    return (
        named.join(per_reader, "reader_id", "left")
        .groupBy("reader_name")
        .agg(
            F.count("*").alias("readers_count"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("loans_count"),
        )
        .where(F.col("readers_count") >= 2)
    )


NAMESAKE_READERS_SQL = """
WITH r AS (SELECT DISTINCT reader_id, first_name || ' ' || last_name AS reader_name FROM (SELECT DISTINCT * FROM readers)
           WHERE first_name IS NOT NULL AND last_name IS NOT NULL),
n AS (SELECT reader_name FROM r GROUP BY 1 HAVING count(DISTINCT reader_id) >= 2),
l AS (SELECT DISTINCT * FROM loans)
SELECT n.reader_name,
       (SELECT count(DISTINCT reader_id) FROM r WHERE r.reader_name = n.reader_name)::BIGINT AS readers_count,
       (SELECT count(*) FROM l JOIN r ON l.reader_id = r.reader_id WHERE r.reader_name = n.reader_name)::BIGINT
       AS loans_count
FROM n
"""


# --- shared_titles ---------------------------------------------------------

def shared_titles(lib: Lending) -> DataFrame:
    """Non-NULL titles held by two or more book ids, with their loan counts."""
    return (
        lib.distinct("books", "title")
        .where(F.col("title").isNotNull())
        .join(loans_per_book(lib), "book_id", "left")
        .groupBy("title")
        .agg(
            F.count("*").alias("books_count"),
            F.coalesce(F.sum("n_loans"), F.lit(0)).cast("long").alias("loans_count"),
        )
        .where(F.col("books_count") >= 2)
    )


SHARED_TITLES_SQL = """
WITH b AS (SELECT DISTINCT book_id, title FROM (SELECT DISTINCT * FROM books) WHERE title IS NOT NULL),
t AS (SELECT title FROM b GROUP BY 1 HAVING count(DISTINCT book_id) >= 2),
l AS (SELECT DISTINCT * FROM loans)
SELECT t.title,
       (SELECT count(DISTINCT book_id) FROM b WHERE b.title = t.title)::BIGINT AS books_count,
       (SELECT count(*) FROM l JOIN b ON l.book_id = b.book_id WHERE b.title = t.title)::BIGINT AS loans_count
FROM t
"""


# --- publisher_loan_counts -------------------------------------------------

def publisher_loan_counts(lib: Lending) -> DataFrame:
    """Loans per publisher name, most-lent first; equal names merge."""
    publishers = broadcast_if_small(lib.distinct("publishers", "publisher_name"))
    return (
        loans_per_book(lib)
        .join(lib.distinct("books", "publisher_id"), "book_id")
        .groupBy("publisher_id")
        .agg(F.sum("n_loans").alias("n"))
        .join(publishers, "publisher_id")
        .groupBy("publisher_name")
        .agg(F.sum("n").cast("long").alias("total_loans"))
        .orderBy(F.desc("total_loans"), F.asc("publisher_name"))
    )


PUBLISHER_LOAN_COUNTS_SQL = """
WITH l AS (SELECT DISTINCT * FROM loans), b AS (SELECT DISTINCT * FROM books)
SELECT p.publisher_name, count(*)::BIGINT AS total_loans
FROM l JOIN b ON l.book_id = b.book_id JOIN publishers p ON b.publisher_id = p.publisher_id
GROUP BY 1 ORDER BY total_loans DESC, p.publisher_name
"""


# --- per-genre views -------------------------------------------------------

def monthly_loans_by_genre(lib: Lending) -> DataFrame:
    """Loans per (genre name, calendar month); pairs without loans give no row."""
    per_book_month = (
        lib.distinct("loans", "book_id", "loan_date")
        .groupBy("book_id", month_of("loan_date").alias("loan_month"))
        .agg(F.count("*").alias("n"))
    )
    return (
        per_book_month.join(book_genres(lib), "book_id")
        .groupBy("genre_name", "loan_month")
        .agg(F.sum("n").cast("long").alias("loans_count"))
        .orderBy("genre_name", "loan_month")
    )


MONTHLY_LOANS_BY_GENRE_SQL = """
WITH l AS (SELECT DISTINCT * FROM loans), b AS (SELECT DISTINCT * FROM books), g AS (SELECT DISTINCT * FROM genres)
SELECT g.genre_name, strftime(l.loan_date, '%Y-%m') AS loan_month, count(*)::BIGINT AS loans_count
FROM l JOIN b ON l.book_id = b.book_id JOIN g ON b.genre_id = g.genre_id
GROUP BY 1, 2 ORDER BY 1, 2
"""


def _top_per_group(df: DataFrame, group: str, item: str, measure: str, n: int) -> DataFrame:
    """Keep the n rows per group with the largest measure, item ascending on ties."""
    w = Window.partitionBy(group).orderBy(F.desc(measure), F.asc(item))
    return (
        df.withColumn("rank_in_genre", F.row_number().over(w))
        .where(F.col("rank_in_genre") <= n)
        .select(group, item, measure, F.col("rank_in_genre").cast("int").alias("rank_in_genre"))
        .orderBy(group, "rank_in_genre")
    )


def top_books_by_genre(lib: Lending, n: int = 10) -> DataFrame:
    """For every genre name, its n most-loaned titles with their position."""
    titled = lib.distinct("books", "title").where(F.col("title").isNotNull())
    counts = (
        loans_per_book(lib)
        .join(titled, "book_id")
        .join(book_genres(lib), "book_id")
        .groupBy("genre_name", "title")
        .agg(F.sum("n_loans").cast("long").alias("times_loaned"))
    )
    return _top_per_group(counts, "genre_name", "title", "times_loaned", n)


TOP_BOOKS_BY_GENRE_SQL = """
WITH l AS (SELECT DISTINCT * FROM loans), b AS (SELECT DISTINCT * FROM books), g AS (SELECT DISTINCT * FROM genres),
c AS (SELECT g.genre_name, b.title, count(*)::BIGINT AS times_loaned
      FROM l JOIN b ON l.book_id = b.book_id JOIN g ON b.genre_id = g.genre_id
      WHERE b.title IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, (row_number() OVER (PARTITION BY genre_name ORDER BY times_loaned DESC, title))::INTEGER
              AS rank_in_genre FROM c)
SELECT * FROM r WHERE rank_in_genre <= 10 ORDER BY genre_name, rank_in_genre
"""


def top_reader_names_by_genre(lib: Lending, n: int = 10) -> DataFrame:
    """For every genre name, the n reader names with most loans (namesakes merge).

    Loans are counted per (book, reader) first. A popular book can still have
    a great many readers, so adaptive execution splits its partition where it
    meets its genre.
    """
    per_book_reader = (
        lib.distinct("loans", "book_id", "reader_id")
        .groupBy("book_id", "reader_id")
        .agg(F.count("*").alias("n"))
    )
    counts = (
        per_book_reader.join(book_genres(lib), "book_id")
        .groupBy("genre_name", "reader_id")
        .agg(F.sum("n").alias("n"))
        .join(reader_names(lib).select("reader_id", "reader_name"), "reader_id")
        .groupBy("genre_name", "reader_name")
        .agg(F.sum("n").cast("long").alias("total_loans"))
    )
    return _top_per_group(counts, "genre_name", "reader_name", "total_loans", n)


TOP_READER_NAMES_BY_GENRE_SQL = """
WITH l AS (SELECT DISTINCT * FROM loans), b AS (SELECT DISTINCT * FROM books), g AS (SELECT DISTINCT * FROM genres),
rd AS (SELECT DISTINCT * FROM readers),
c AS (SELECT g.genre_name, rd.first_name || ' ' || rd.last_name AS reader_name, count(*)::BIGINT AS total_loans
      FROM l JOIN b ON l.book_id = b.book_id JOIN g ON b.genre_id = g.genre_id JOIN rd ON l.reader_id = rd.reader_id
      GROUP BY 1, 2),
r AS (SELECT *, (row_number() OVER (PARTITION BY genre_name ORDER BY total_loans DESC, reader_name))::INTEGER
              AS rank_in_genre FROM c)
SELECT * FROM r WHERE rank_in_genre <= 10 ORDER BY genre_name, rank_in_genre
"""


# --- reconcile_fines -------------------------------------------------------

def reconcile_fines(lib: Lending) -> DataFrame:
    """Loans where stored fines disagree with the fines the lending rule demands."""
    expected = assess_fines(lib.loans).select("loan_id", F.col("amount").alias("expected_amount"))
    stored = (
        lib.distinct("fines", "loan_id", "amount")
        .groupBy("loan_id")
        .agg(F.sum("amount").cast("decimal(18,2)").alias("stored_amount"), F.count("*").alias("stored_fines"))
    )
    both = expected.join(stored, "loan_id", "full_outer")
    issue = (
        F.when(F.col("stored_amount").isNull(), F.lit("missing"))
        .when(F.col("expected_amount").isNull(), F.lit("unexpected"))
        .when(F.col("expected_amount") != F.col("stored_amount"), F.lit("amount_differs"))
    )
    return both.select(
        "loan_id",
        F.col("expected_amount").cast("decimal(18,2)").alias("expected_amount"),
        "stored_amount",
        F.coalesce("stored_fines", F.lit(0)).cast("long").alias("stored_fines"),
        issue.alias("issue"),
    ).where(F.col("issue").isNotNull())


RECONCILE_FINES_SQL = """
WITH l AS (SELECT DISTINCT * FROM loans),
e AS (SELECT loan_id, (10.00 * (return_date - due_date))::DECIMAL(18,2) AS expected_amount FROM l
      WHERE status = 'returned' AND return_date IS NOT NULL AND due_date IS NOT NULL AND return_date > due_date),
s AS (SELECT loan_id, sum(amount)::DECIMAL(18,2) AS stored_amount, count(*)::BIGINT AS stored_fines
      FROM (SELECT DISTINCT * FROM fines) GROUP BY 1),
j AS (SELECT coalesce(e.loan_id, s.loan_id) AS loan_id, e.expected_amount, s.stored_amount,
             coalesce(s.stored_fines, 0)::BIGINT AS stored_fines,
             CASE WHEN s.stored_amount IS NULL THEN 'missing' WHEN e.expected_amount IS NULL THEN 'unexpected'
                  WHEN e.expected_amount <> s.stored_amount THEN 'amount_differs' END AS issue
      FROM e FULL OUTER JOIN s ON e.loan_id = s.loan_id)
SELECT * FROM j WHERE issue IS NOT NULL
"""


# --- late returns by genre and by tenure, unpaid fines by age ---------------

def _returned_per(lib: Lending, key: str) -> DataFrame:
    """key, returned_total, overdue_count over distinct returned loans."""
    return (
        lib.distinct("loans", key, "status", "return_date", "due_date")
        .where(is_returned())
        .groupBy(key)
        .agg(F.count("*").alias("returned_total"), F.count_if(is_late()).alias("overdue_count"))
    )


def _with_pct(df: DataFrame, group: str) -> DataFrame:
    return df.select(
        group,
        F.col("returned_total").cast("long").alias("returned_total"),
        F.col("overdue_count").cast("long").alias("overdue_count"),
        pct_half_up(F.col("overdue_count"), F.col("returned_total")).alias("overdue_pct"),
    ).orderBy(F.desc("overdue_pct"), F.asc(group))


def overdue_rate_by_genre(lib: Lending) -> DataFrame:
    """Late-return share of returned loans per genre name, highest share first."""
    per_genre = (
        _returned_per(lib, "book_id")
        .join(book_genres(lib), "book_id")
        .groupBy("genre_name")
        .agg(F.sum("returned_total").alias("returned_total"), F.sum("overdue_count").alias("overdue_count"))
    )
    return _with_pct(per_genre, "genre_name")


OVERDUE_RATE_BY_GENRE_SQL = """
WITH l AS (SELECT DISTINCT * FROM loans WHERE status = 'returned'), b AS (SELECT DISTINCT * FROM books),
     g AS (SELECT DISTINCT * FROM genres),
c AS (SELECT g.genre_name, count(*)::BIGINT AS bt,
             (count(*) FILTER (WHERE l.return_date > l.due_date))::BIGINT AS a
      FROM l JOIN b ON l.book_id = b.book_id JOIN g ON b.genre_id = g.genre_id GROUP BY 1)
SELECT genre_name, bt AS returned_total, a AS overdue_count,
       (((20000 * a + bt) // (2 * bt))::DECIMAL(38,0) / 100)::DECIMAL(5,2) AS overdue_pct
FROM c ORDER BY overdue_pct DESC, genre_name
"""


def overdue_rate_by_tenure(lib: Lending, as_of: dt.date = AS_OF) -> DataFrame:
    """Late-return share of returned loans per reader tenure band as of a day."""
    readers = lib.distinct("readers", "registration_date").select(
        "reader_id",
        tenure_segment(days_between(F.lit(as_of), "registration_date")).alias("registration_segment"),
    )
    per_band = (
        _returned_per(lib, "reader_id")
        .join(readers, "reader_id")
        .groupBy("registration_segment")
        .agg(F.sum("returned_total").alias("returned_total"), F.sum("overdue_count").alias("overdue_count"))
    )
    return _with_pct(per_band, "registration_segment")


OVERDUE_RATE_BY_TENURE_SQL = """
WITH l AS (SELECT DISTINCT * FROM loans WHERE status = 'returned'), r AS (SELECT DISTINCT * FROM readers),
s AS (SELECT reader_id, CASE WHEN DATE '2026-08-05' - registration_date < 180 THEN 'до 6 мес'
                             WHEN DATE '2026-08-05' - registration_date < 365 THEN '6-12 мес'
                             WHEN DATE '2026-08-05' - registration_date < 730 THEN '1-2 года'
                             ELSE 'более 2 лет' END AS registration_segment FROM r),
c AS (SELECT s.registration_segment, count(*)::BIGINT AS bt,
             (count(*) FILTER (WHERE l.return_date > l.due_date))::BIGINT AS a
      FROM l JOIN s ON l.reader_id = s.reader_id GROUP BY 1)
SELECT registration_segment, bt AS returned_total, a AS overdue_count,
       (((20000 * a + bt) // (2 * bt))::DECIMAL(38,0) / 100)::DECIMAL(5,2) AS overdue_pct
FROM c ORDER BY overdue_pct DESC, registration_segment
"""

# Age bands of unpaid fines in days since issue, and the band of a fine with no issue date.
FINE_AGE_BANDS = ((30, "до 30 дней"), (90, "30-89 дней"), (180, "90-179 дней"))
FINE_AGE_OLDEST = "180 дней и больше"
FINE_AGE_UNKNOWN = "без даты"


def unpaid_fines_aging(fines: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Unpaid fines by age band as of a day: how many and how much (oldest debt last)."""
    days = days_between(F.lit(as_of), "issued_date")
    band = F.when(F.col("issued_date").isNull(), F.lit(FINE_AGE_UNKNOWN))
    order = F.when(F.col("issued_date").isNull(), F.lit(len(FINE_AGE_BANDS) + 1))
    for i, (limit, label) in enumerate(FINE_AGE_BANDS):
        band = band.when(days < limit, F.lit(label))
        order = order.when(days < limit, F.lit(i))
    band, order = band.otherwise(F.lit(FINE_AGE_OLDEST)), order.otherwise(F.lit(len(FINE_AGE_BANDS)))
    return (
        fines.select("fine_id", "amount", "issued_date", "paid").distinct()
        .where(F.col("paid") == F.lit(False))
        .groupBy(order.alias("band_order"), band.alias("age_band"))
        .agg(F.count("*").alias("fines_count"), F.sum("amount").cast("decimal(18,2)").alias("unpaid_amount"))
        .orderBy("band_order")
        .select("age_band", "fines_count", "unpaid_amount")
    )


UNPAID_FINES_AGING_SQL = """
WITH f AS (SELECT DISTINCT * FROM fines WHERE paid = false),
b AS (SELECT amount,
             CASE WHEN issued_date IS NULL THEN 4 WHEN DATE '2026-08-05' - issued_date < 30 THEN 0
                  WHEN DATE '2026-08-05' - issued_date < 90 THEN 1 WHEN DATE '2026-08-05' - issued_date < 180 THEN 2
                  ELSE 3 END AS band_order FROM f)
SELECT (['до 30 дней', '30-89 дней', '90-179 дней', '180 дней и больше', 'без даты'])[band_order + 1] AS age_band,
       count(*)::BIGINT AS fines_count, sum(amount)::DECIMAL(18,2) AS unpaid_amount
FROM b GROUP BY band_order ORDER BY band_order
"""


# --- copies on hand and late streaks ----------------------------------------

def book_availability(lib: Lending, as_of: dt.date = AS_OF) -> DataFrame:
    """Copies out and on hand per book at the end of a day; flags books lent beyond their stock."""
    day = F.lit(as_of)
    out = (
        lib.distinct("loans", "book_id", "loan_date", "return_date")
        .where((F.col("loan_date") <= day) & (F.col("return_date").isNull() | (F.col("return_date") > day)))
        .groupBy("book_id").agg(F.count("*").alias("copies_out"))
    )
    copies_out = F.coalesce("copies_out", F.lit(0))
    return lib.distinct("books", "title", "total_copies").join(out, "book_id", "left").select(
        "book_id", "title", "total_copies", copies_out.alias("copies_out"),
        (F.col("total_copies") - copies_out).cast("long").alias("copies_on_hand"),
        F.when(F.col("total_copies").isNotNull(), (copies_out >= 1) & (copies_out > F.col("total_copies"))).alias("over_lent"),
    )


BOOK_AVAILABILITY_SQL = """
WITH b AS (SELECT DISTINCT book_id, title, total_copies FROM books),
o AS (SELECT book_id, count(*)::BIGINT AS n FROM (SELECT DISTINCT * FROM loans)
      WHERE loan_date <= DATE '2026-08-05' AND (return_date IS NULL OR return_date > DATE '2026-08-05') GROUP BY 1)
SELECT b.book_id, title, total_copies, coalesce(n, 0)::BIGINT AS copies_out,
       (total_copies - coalesce(n, 0))::BIGINT AS copies_on_hand,
       CASE WHEN total_copies IS NOT NULL THEN coalesce(n, 0) >= 1 AND coalesce(n, 0) > total_copies END AS over_lent
FROM b LEFT JOIN o USING (book_id)
"""


def reader_late_streaks(lib: Lending) -> DataFrame:
    """Longest run of late returns per reader, in order of return date and loan id.

    A streak is known by the number of on-time returns before it. They are
    counted within a day first and then over the reader's days, so a reader
    with a great many loans is not ordered in a single task.
    """
    returns = (
        lib.distinct("loans", "reader_id", "due_date", "return_date", "status")
        .where(is_returned() & F.col("return_date").isNotNull())
        .select("loan_id", "reader_id", "return_date", F.when(is_late(), 1).otherwise(0).alias("late"))
    )
    within = F.sum(1 - F.col("late")).over(Window.partitionBy("reader_id", "return_date").orderBy("loan_id"))
    earlier = Window.partitionBy("reader_id").orderBy("return_date").rowsBetween(Window.unboundedPreceding, -1)
    days = returns.groupBy("reader_id", "return_date").agg(F.sum(1 - F.col("late")).alias("on_time")).select(
        "reader_id", "return_date", F.coalesce(F.sum("on_time").over(earlier), F.lit(0)).alias("before"))
    return (
        returns.withColumn("within", within).join(days, ["reader_id", "return_date"])
        .groupBy("reader_id", (F.col("before") + F.col("within")).alias("streak")).agg(F.sum("late").alias("n"))
        .groupBy("reader_id").agg(F.max("n").alias("longest_streak")).where("longest_streak > 0")
        .join(reader_names(lib).select("reader_id", "reader_name"), "reader_id")
        .select("reader_id", "reader_name", "longest_streak")
        .orderBy(F.desc("longest_streak"), "reader_id")
    )


READER_LATE_STREAKS_SQL = """
WITH l AS (SELECT loan_id, reader_id, return_date, coalesce(return_date > due_date, false) AS late
           FROM (SELECT DISTINCT * FROM loans) WHERE status = 'returned' AND return_date IS NOT NULL),
s AS (SELECT reader_id, late, sum(CASE WHEN late THEN 0 ELSE 1 END) OVER (PARTITION BY reader_id ORDER BY return_date, loan_id) AS streak FROM l),
n AS (SELECT reader_id, streak, count(*)::BIGINT AS n FROM s WHERE late GROUP BY 1, 2),
r AS (SELECT DISTINCT reader_id, first_name || ' ' || last_name AS reader_name FROM readers)
SELECT reader_id, reader_name, max(n) AS longest_streak FROM n JOIN r USING (reader_id) GROUP BY 1, 2 ORDER BY 3 DESC, 1
"""
