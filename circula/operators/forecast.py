"""Expected loans per genre in coming months, as a basis for buying books."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circula.operators.analysis import book_genres
from circula.session import shared_dir
from circula.sources.tables import Lending

# A month that loans cover for fewer days than this is no guide to its season.
MIN_DAYS = 15
# Loans added to both years before they are compared, so that a few loans do not make a trend.
STEADY = 50


def _plus_months(month: dt.date, n: int) -> dt.date:
    years, index = divmod(month.year * 12 + month.month - 1 + n, 12)
    return dt.date(years, index + 1, 1)


def _yearly_growth(per_day: DataFrame, last: dt.date) -> float:
    """Loans of the year up to `last` over those of the year before, on days that have loans in both."""
    before = per_day.select(F.add_months("loan_date", 12).alias("loan_date"), F.col("n").alias("before")).groupBy("loan_date").agg(F.sum("before").alias("before"))
    years = (per_day.where(F.col("loan_date") > F.add_months(F.lit(last), -12)).join(before, "loan_date")
             .agg(F.sum("n"), F.sum("before")).first())
    return ((years[0] or 0) + STEADY) / ((years[1] or 0) + STEADY)


def forecast_monthly_loans_by_genre(lib: Lending, first_month: dt.date = dt.date(2026, 5, 1), months: int = 3) -> DataFrame:
    """genre_name, loan_month and expected_loans for `months` months from `first_month` on.

    Only loans before `first_month` count. A month is expected to repeat the latest
    same month of an earlier year, times the yearly growth of all loans. Half of the
    figure comes from the genre's own loans in that month. The other half is the
    genre's share of the last year's loans in all loans of that month, which is
    steadier where a genre has few loans. A month without a forerunner gets the
    genre's average. Every genre with a loan has a row for every month.

    Loans are counted per genre and day first. What reaches Spark's driver is one
    row per calendar month.
    """
    spark = lib.loans.sparkSession
    shared_dir(spark)
    first_month = first_month.replace(day=1)
    per_book = (lib.distinct("loans", "book_id", "loan_date").where(F.col("loan_date") < F.lit(first_month))
                .groupBy("book_id", "loan_date").agg(F.count("*").alias("n")))
    daily = per_book.join(book_genres(lib), "book_id").groupBy("genre_name", "loan_date").agg(F.sum("n").alias("n")).checkpoint()
    per_day = daily.groupBy("loan_date").agg(F.sum("n").alias("n"))
    totals = {r.month: r for r in per_day.groupBy(F.trunc("loan_date", "month").alias("month"))
              .agg(F.sum("n").alias("n"), F.min("loan_date").alias("first"), F.max("loan_date").alias("last")).collect()}
    if not totals:
        return spark.createDataFrame([], "genre_name string, loan_month string, expected_loans double")
    first, last = totals[min(totals)].first, totals[max(totals)].last
    growth = _yearly_growth(per_day, last)
    average = sum(r.n for r in totals.values()) / ((last - first).days + 1) * 365.25 / 12

    def season(month: dt.date) -> tuple[dt.date | None, float, float]:
        """The forerunner of a month, its loans, and the factor from them to the month."""
        for earlier in sorted((m for m in totals if m.month == month.month), reverse=True):
            days = calendar.monthrange(earlier.year, earlier.month)[1]
            covered = (min(earlier + dt.timedelta(days - 1), last) - max(earlier, first)).days + 1
            if covered >= MIN_DAYS:
                return earlier, float(totals[earlier].n), days / covered * growth ** (month.year - earlier.year)
        return None, average, 1.0

    ahead = []
    for month in (_plus_months(first_month, n) for n in range(months)):
        earlier, loans, factor = season(month)
        ahead.append(F.struct(F.lit(month.strftime("%Y-%m")).alias("loan_month"), F.lit(earlier).cast("date").alias("earlier"),
                              F.lit(loans).alias("loans"), F.lit(factor).alias("factor")))
    year_ago = _plus_months(last.replace(day=1), -12)
    recent = F.sum(F.when(F.col("month") > F.lit(year_ago), F.col("n")).otherwise(0))
    last_year = sum(r.n for month, r in totals.items() if month > year_ago)
    genres = (daily.groupBy("genre_name", F.trunc("loan_date", "month").alias("month")).agg(F.sum("n").alias("n"))
              .groupBy("genre_name").agg((recent / F.lit(last_year)).alias("share"),
                                         F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("by_month")))
    shared = F.col("share") * F.col("m.loans")
    own = F.when(F.col("m.earlier").isNull(), shared).otherwise(F.coalesce(F.try_element_at("by_month", F.col("m.earlier")), F.lit(0)))
    return (genres.withColumn("m", F.explode(F.array(*ahead)))
            .select("genre_name", "m.loan_month", ((own + shared) / 2 * F.col("m.factor")).alias("expected_loans")))
