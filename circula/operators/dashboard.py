"""Dashboard measures: the headline cards, fine totals and the genre slicer.

Each card is a global aggregate over its own table, so several fines on one
loan never inflate the loan count. Two one-row aggregates are combined by a
union and one more aggregate, not by a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circula.functions.columns import broadcast_if_small, zero_money
from circula.sources.tables import Lending


def _unpaid(amount: str = "amount", paid: str = "paid") -> F.Column:
    return F.when(F.col(paid) == F.lit(False), F.col(amount))


def _cards(loans_count: DataFrame, unpaid: DataFrame) -> DataFrame:
    """Combine a one-row loan count and a one-row unpaid sum into one row."""
    both = loans_count.select(
        F.col("total_loans").cast("long").alias("total_loans"),
        F.lit(None).cast("decimal(18,2)").alias("unpaid_amount"),
    ).unionByName(
        unpaid.select(
            F.lit(None).cast("long").alias("total_loans"),
            F.col("unpaid_amount").cast("decimal(18,2)").alias("unpaid_amount"),
        )
    )
    return both.agg(
        F.coalesce(F.sum("total_loans"), F.lit(0)).cast("long").alias("total_loans"),
        F.coalesce(F.sum("unpaid_amount"), zero_money()).cast("decimal(18,2)").alias("unpaid_amount"),
    )


def dashboard_kpis(lib: Lending) -> DataFrame:
    """Total loans and total unpaid fine amount, each over its own table."""
    loans = lib.loans.select("loan_id").distinct().agg(F.count("*").alias("total_loans"))
    unpaid = lib.distinct("fines", "amount", "paid").where(F.col("paid") == F.lit(False)).agg(F.sum("amount").alias("unpaid_amount"))
    return _cards(loans, unpaid)


DASHBOARD_KPIS_SQL = """
SELECT (SELECT count(*) FROM (SELECT DISTINCT * FROM loans))::BIGINT AS total_loans,
       coalesce((SELECT sum(amount) FROM (SELECT DISTINCT * FROM fines) WHERE paid = false), 0)::DECIMAL(18,2)
       AS unpaid_amount
"""


def fine_totals(fines: DataFrame) -> DataFrame:
    """Accrued and unpaid totals over distinct fines; 0.00 when nothing is summed."""
    return (
        fines.select("fine_id", "amount", "paid")
        .distinct()
        .agg(
            F.coalesce(F.sum("amount"), zero_money()).cast("decimal(18,2)").alias("accrued_amount"),
            F.coalesce(F.sum(_unpaid()), zero_money()).cast("decimal(18,2)").alias("unpaid_amount"),
        )
    )


FINE_TOTALS_SQL = """
WITH f AS (SELECT DISTINCT * FROM fines)
SELECT coalesce(sum(amount), 0)::DECIMAL(18,2) AS accrued_amount,
       coalesce(sum(amount) FILTER (WHERE paid = false), 0)::DECIMAL(18,2) AS unpaid_amount
FROM f
"""


def selected_genre_ids(lib: Lending, genres: Sequence[str]) -> DataFrame:
    """genre_id of every genre whose name exactly equals a chosen name."""
    return broadcast_if_small(
        lib.genres.where(F.col("genre_name").isin(list(genres))).select("genre_id").distinct()
    )


def filter_by_genre(lib: Lending, genres: Sequence[str]) -> Lending:
    """Restrict books, loans and fines to the chosen genres (the genre slicer).

    Semi joins walk down the references: genres -> books -> loans -> fines.
    Dimension tables other than books are left whole.
    """
    books = lib.books.join(selected_genre_ids(lib, genres), "genre_id", "left_semi")
    loans = lib.loans.join(books.select("book_id"), "book_id", "left_semi")
    fines = lib.fines.join(loans.select("loan_id"), "loan_id", "left_semi")
    return lib.replace(books=books, loans=loans, fines=fines)


def genre_filtered_kpis(lib: Lending, genres: Sequence[str] = ("История",)) -> DataFrame:
    """The headline cards restricted to chosen genre names.

    The filter comes first: only loans of the chosen books, and fines of those
    loans, are deduplicated and summed.
    """
    return dashboard_kpis(filter_by_genre(lib, genres))


GENRE_FILTERED_KPIS_SQL = """
WITH g AS (SELECT genre_id FROM genres WHERE genre_name IN ('История')),
b AS (SELECT DISTINCT book_id FROM books WHERE genre_id IN (SELECT genre_id FROM g)),
l AS (SELECT DISTINCT * FROM loans WHERE book_id IN (SELECT book_id FROM b)),
f AS (SELECT DISTINCT * FROM fines WHERE loan_id IN (SELECT loan_id FROM l))
SELECT (SELECT count(*) FROM l)::BIGINT AS total_loans,
       coalesce((SELECT sum(amount) FROM f WHERE paid = false), 0)::DECIMAL(18,2) AS unpaid_amount
"""


def kpis_by_genre(lib: Lending) -> DataFrame:
    """genre_id, total_loans and unpaid_amount of each genre that has books.

    A book has one genre, so the cards of any choice of genres are sums over these
    few rows (`kpis_of_genres`): store them once, and the slicer reads no loans.
    """
    owed = lib.distinct("fines", "loan_id", "amount", "paid").groupBy("loan_id").agg(F.sum(_unpaid()).alias("unpaid"))
    per_book = (lib.distinct("loans", "book_id").join(owed, "loan_id", "left")
                .groupBy("book_id").agg(F.count("*").alias("loans"), F.sum("unpaid").alias("unpaid")))
    return (lib.distinct("books", "genre_id").where("genre_id IS NOT NULL").join(per_book, "book_id", "left").groupBy("genre_id")
            .agg(F.coalesce(F.sum("loans"), F.lit(0)).cast("long").alias("total_loans"),
                 F.coalesce(F.sum("unpaid"), zero_money()).cast("decimal(18,2)").alias("unpaid_amount")))


KPIS_BY_GENRE_SQL = """
WITH b AS (SELECT DISTINCT * FROM books WHERE genre_id IS NOT NULL), l AS (SELECT DISTINCT * FROM loans), f AS (SELECT DISTINCT * FROM fines),
lent AS (SELECT genre_id, count(*) AS n FROM l JOIN b USING (book_id) GROUP BY 1),
owed AS (SELECT genre_id, sum(amount) AS s FROM f JOIN l USING (loan_id) JOIN b USING (book_id) WHERE NOT paid GROUP BY 1)
SELECT genre_id, coalesce(n, 0)::BIGINT AS total_loans, coalesce(s, 0)::DECIMAL(18,2) AS unpaid_amount
FROM (SELECT DISTINCT genre_id FROM b) LEFT JOIN lent USING (genre_id) LEFT JOIN owed USING (genre_id)
"""


def kpis_of_genres(by_genre: DataFrame, genre_table: DataFrame, genres: Sequence[str]) -> DataFrame:
    """The headline cards of the chosen genre names, from the stored figures of each genre."""
    chosen = genre_table.where(F.col("genre_name").isin(list(genres))).select("genre_id").distinct()
    return by_genre.join(chosen, "genre_id", "left_semi").agg(
        F.coalesce(F.sum("total_loans"), F.lit(0)).cast("long").alias("total_loans"),
        F.coalesce(F.sum("unpaid_amount"), zero_money()).cast("decimal(18,2)").alias("unpaid_amount"))
