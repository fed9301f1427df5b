"""How long books are kept, with those still out counted for as long as they have been out."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from circula.functions.columns import broadcast_if_small, days_between
from circula.schema import AS_OF
from circula.sources.tables import Lending


def days_held_curve(lib: Lending, as_of: dt.date = AS_OF) -> DataFrame:
    """Share of each genre's loans kept longer than any number of days (Kaplan-Meier).

    A loan that is still out on `as_of` says only that it lasts at least until
    then. It counts among the loans at risk up to that many days, and never as a
    return. Returns before the loan, and `returned` loans without a date, say
    nothing and are left out. One row per genre_name and day with a return:
    at_risk, returned, kept_longer.

    Loans are first counted per book and duration, so the curves are computed
    from one row per genre and day at most.
    """
    day = F.lit(as_of)
    loans = lib.distinct("loans", "book_id", "loan_date", "return_date", "status").where(F.col("loan_date") <= day)
    back = F.coalesce(F.col("return_date") <= day, F.lit(False))
    lasted = (
        loans.where((F.col("return_date").isNull() | (F.col("return_date") >= F.col("loan_date")))
                    & ~(F.col("return_date").isNull() & F.coalesce(F.col("status") == "returned", F.lit(False))))
        .select("book_id", back.alias("back"), days_between(F.when(back, F.col("return_date")).otherwise(day), "loan_date").alias("days_held"))
        .groupBy("book_id", "days_held").agg(F.count_if("back").alias("returned"), F.count("*").alias("ended"))
    )
    books = lib.distinct("books", "genre_id").select("book_id", "genre_id")
    genres = broadcast_if_small(lib.distinct("genres", "genre_name"))
    per_day = (lasted.join(books, "book_id").join(genres, "genre_id").groupBy("genre_name", "days_held")
               .agg(F.sum("returned").alias("returned"), F.sum("ended").alias("ended")))
    genre = Window.partitionBy("genre_name")
    at_risk = F.sum("ended").over(genre.orderBy(F.desc("days_held")))
    kept = F.product(1 - F.col("returned") / F.col("at_risk")).over(genre.orderBy("days_held"))
    return per_day.withColumn("at_risk", at_risk).where("returned > 0").select("genre_name", "days_held", "at_risk", "returned", kept.alias("kept_longer"))


DAYS_HELD_CURVE_SQL = """
WITH l AS (SELECT DISTINCT * FROM loans WHERE loan_date <= DATE '2026-08-05'),
d AS (SELECT book_id, coalesce(return_date <= DATE '2026-08-05', false) AS back,
             (CASE WHEN return_date <= DATE '2026-08-05' THEN return_date ELSE DATE '2026-08-05' END - loan_date)::INTEGER AS days_held
      FROM l WHERE coalesce(return_date >= loan_date, status IS DISTINCT FROM 'returned')),
g AS (SELECT genre_name, days_held, back FROM d JOIN (SELECT DISTINCT book_id, genre_id FROM books) USING (book_id)
      JOIN (SELECT DISTINCT genre_id, genre_name FROM genres) USING (genre_id)),
n AS (SELECT genre_name, days_held, count(*) FILTER (WHERE back) AS returned, count(*) AS ended FROM g GROUP BY 1, 2),
r AS (SELECT *, sum(ended) OVER (PARTITION BY genre_name ORDER BY days_held DESC) AS at_risk FROM n)
SELECT genre_name, days_held, at_risk::BIGINT AS at_risk, returned::BIGINT AS returned,
       product(1 - returned / at_risk::DOUBLE) OVER (PARTITION BY genre_name ORDER BY days_held) AS kept_longer
FROM r WHERE returned > 0
"""
