"""Runnable jobs: one function of (spark, location) per lending query.

`location` is the folder holding the seven lending tables as Parquet. Query
jobs read what they need lazily and return a DataFrame; nothing runs until
the caller collects or writes the result. Jobs that write (tables, CSV
datasets, streaming sinks) do so when called, into a fresh folder under the
session's shared checkpoint folder, and return a summary or what they wrote.
Jobs with an `out_dir` go on from what an earlier call left there.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circula.operators import analysis, approx, dashboard, demand, durations, forecast, integrity, late_returns, metrics, reports, rules
from circula.plans import cleaning, maintain, publish
from circula.schema import TABLES
from circula.session import run_concurrently, run_dir
from circula.sources.tables import read_lending, read_table, table_path
from circula.streaming import lending as streaming


def top_books(spark: SparkSession, location: str) -> DataFrame:
    return reports.top_books(read_lending(spark, location))


def genre_popularity(spark: SparkSession, location: str) -> DataFrame:
    return reports.genre_popularity(read_lending(spark, location))


def top_readers(spark: SparkSession, location: str) -> DataFrame:
    return reports.top_readers(read_lending(spark, location))


def overdue_rate(spark: SparkSession, location: str) -> DataFrame:
    return reports.overdue_rate(read_lending(spark, location))


def avg_days_held(spark: SparkSession, location: str) -> DataFrame:
    return reports.avg_days_held(read_lending(spark, location))


def monthly_loans(spark: SparkSession, location: str) -> DataFrame:
    return reports.monthly_loans(read_lending(spark, location))


def never_loaned_books(spark: SparkSession, location: str) -> DataFrame:
    return reports.never_loaned_books(read_lending(spark, location))


def unpaid_fines(spark: SparkSession, location: str) -> DataFrame:
    return reports.unpaid_fines(read_lending(spark, location))


def publisher_book_counts(spark: SparkSession, location: str) -> DataFrame:
    return reports.publisher_book_counts(read_lending(spark, location))


def monthly_reader_rank(spark: SparkSession, location: str) -> DataFrame:
    return reports.monthly_reader_rank(read_lending(spark, location))


def cumulative_loans(spark: SparkSession, location: str) -> DataFrame:
    return reports.cumulative_loans(read_lending(spark, location))


def reader_tenure_segments(spark: SparkSession, location: str) -> DataFrame:
    return reports.reader_tenure_segments(read_lending(spark, location))


def reliable_readers(spark: SparkSession, location: str) -> DataFrame:
    return reports.reliable_readers(read_lending(spark, location))


def avg_fine_by_genre(spark: SparkSession, location: str) -> DataFrame:
    return reports.avg_fine_by_genre(read_lending(spark, location))


# --- analysis-script metrics and dashboard measures ------------------------

def overdue_pct(spark: SparkSession, location: str) -> DataFrame:
    return metrics.overdue_pct(read_lending(spark, location))


def mean_days_held(spark: SparkSession, location: str) -> DataFrame:
    return metrics.mean_days_held(read_lending(spark, location))


def top_reader_names(spark: SparkSession, location: str) -> DataFrame:
    return metrics.top_reader_names(read_lending(spark, location))


def unpaid_fines_by_name(spark: SparkSession, location: str) -> DataFrame:
    return metrics.unpaid_fines_by_name(read_lending(spark, location))


def overdue_share(spark: SparkSession, location: str) -> DataFrame:
    return metrics.overdue_share(read_lending(spark, location))


def dashboard_kpis(spark: SparkSession, location: str) -> DataFrame:
    return dashboard.dashboard_kpis(read_lending(spark, location))


def fine_totals(spark: SparkSession, location: str) -> DataFrame:
    return dashboard.fine_totals(read_table(spark, location, "fines"))


def genre_filtered_kpis(spark: SparkSession, location: str) -> DataFrame:
    return dashboard.genre_filtered_kpis(read_lending(spark, location))


def kpis_by_genre(spark: SparkSession, location: str) -> DataFrame:
    return dashboard.kpis_by_genre(read_lending(spark, location))


# --- lending rules and wide tables -----------------------------------------

def derive_due_dates(spark: SparkSession, location: str) -> DataFrame:
    return rules.derive_due_dates(read_table(spark, location, "loans"))


def derive_loan_status(spark: SparkSession, location: str) -> DataFrame:
    return rules.derive_loan_status(read_table(spark, location, "loans"))


def assess_fines(spark: SparkSession, location: str, out_dir: str | None = None, batch_id: str | None = None) -> DataFrame:
    """Assess fines for late returns and append them, with new ids, to a fines table.

    The table, in `out_dir` or this run's folder, holds the stored fines and the new ones;
    ids continue after the largest stored fine id. Called again with other loans, it fines
    those that no earlier call has fined. `batch_id` names the call; by default it follows from
    the assessed fines, so a rerun appends nothing twice. Returns loan_id, amount, issued_date.
    """
    fines_dir = f"{out_dir or run_dir(spark, 'fines')}/fines"
    assessed = rules.assess_fines(read_table(spark, location, "loans"))
    if out_dir:
        batch_id = batch_id or maintain.rows_name(assessed)
        assessed = maintain.not_fined_before(assessed, fines_dir, batch_id)
    appended = maintain.append_assessed_fines(read_table(spark, location, "fines"), assessed, fines_dir, batch_id or "assessed")
    return appended.select("loan_id", F.col("amount").cast("decimal(18,2)").alias("amount"), "issued_date")


def returned_loans(spark: SparkSession, location: str) -> DataFrame:
    return rules.returned_loans(read_table(spark, location, "loans"))


def loans_full(spark: SparkSession, location: str) -> DataFrame:
    return rules.loans_full(read_lending(spark, location))


def fines_full(spark: SparkSession, location: str) -> DataFrame:
    return rules.fines_full(read_lending(spark, location))


# --- further analyses ------------------------------------------------------

def monthly_overdue_rate(spark: SparkSession, location: str) -> DataFrame:
    return analysis.monthly_overdue_rate(read_lending(spark, location))


def monthly_fines_issued(spark: SparkSession, location: str) -> DataFrame:
    return analysis.monthly_fines_issued(read_table(spark, location, "fines"))


def reader_account_summary(spark: SparkSession, location: str) -> DataFrame:
    return analysis.reader_account_summary(read_lending(spark, location))


def book_circulation_summary(spark: SparkSession, location: str) -> DataFrame:
    return analysis.book_circulation_summary(read_lending(spark, location))


def author_popularity(spark: SparkSession, location: str) -> DataFrame:
    return analysis.author_popularity(read_lending(spark, location))


def current_overdue_loans(spark: SparkSession, location: str) -> DataFrame:
    return analysis.current_overdue_loans(read_table(spark, location, "loans"))


def namesake_readers(spark: SparkSession, location: str) -> DataFrame:
    return analysis.namesake_readers(read_lending(spark, location))


def shared_titles(spark: SparkSession, location: str) -> DataFrame:
    return analysis.shared_titles(read_lending(spark, location))


def publisher_loan_counts(spark: SparkSession, location: str) -> DataFrame:
    return analysis.publisher_loan_counts(read_lending(spark, location))


def monthly_loans_by_genre(spark: SparkSession, location: str) -> DataFrame:
    return analysis.monthly_loans_by_genre(read_lending(spark, location))


def top_books_by_genre(spark: SparkSession, location: str) -> DataFrame:
    return analysis.top_books_by_genre(read_lending(spark, location))


def top_reader_names_by_genre(spark: SparkSession, location: str) -> DataFrame:
    return analysis.top_reader_names_by_genre(read_lending(spark, location))


def reconcile_fines(spark: SparkSession, location: str) -> DataFrame:
    return analysis.reconcile_fines(read_lending(spark, location))


# --- integrity -------------------------------------------------------------

def check_not_null(spark: SparkSession, location: str) -> DataFrame:
    return integrity.check_not_null(read_lending(spark, location))


def check_unique_keys(spark: SparkSession, location: str) -> DataFrame:
    return integrity.check_unique_keys(read_lending(spark, location))


def check_foreign_keys(spark: SparkSession, location: str) -> DataFrame:
    return integrity.check_foreign_keys(read_lending(spark, location))


def check_status_domain(spark: SparkSession, location: str) -> DataFrame:
    return integrity.check_status_domain(read_table(spark, location, "loans"))


def check_type_bounds(spark: SparkSession, location: str) -> DataFrame:
    return integrity.check_type_bounds(read_lending(spark, location))


def integrity_report(spark: SparkSession, location: str) -> DataFrame:
    """The full report, saved as a catalog table in this run's folder."""
    report = integrity.integrity_report(read_lending(spark, location))
    return publish.save_table(report, "integrity_report", run_dir(spark, "integrity_report"))


def quarantine_invalid_rows(spark: SparkSession, location: str) -> DataFrame:
    """Writes each table split into clean and quarantined rows; returns the tags."""
    lib = read_lending(spark, location)
    out = run_dir(spark, "quarantine")

    def split(t: str) -> DataFrame:
        rows = integrity.split_clean_and_quarantined(lib, t)
        for part in ("clean", "quarantine"):  # one by one, as writing both at once sorts all rows
            rows.where(F.col("quality") == part).drop("quality").write.mode("overwrite").parquet(f"{out}/{t}/quality={part}")
        stored = spark.read.schema(rows.schema).parquet(f"{out}/{t}")  # an empty table has no files to tell its columns
        return integrity.quarantine_tags(stored.where("quality = 'quarantine'"), t)

    tags = run_concurrently([partial(split, t) for t in TABLES])
    result = tags[0]
    for t in tags[1:]:
        result = result.unionByName(t)
    return result


# --- tables, loads and maintenance -----------------------------------------

def read_lending_tables(spark: SparkSession, location: str) -> DataFrame:
    return maintain.read_lending_tables(spark, location)


def dedupe_lending_tables(spark: SparkSession, location: str) -> DataFrame:
    return maintain.dedupe_lending_tables(read_lending(spark, location), run_dir(spark, "dedupe"))


def bucket_loans_by_reader(spark: SparkSession, location: str) -> DataFrame:
    return maintain.bucket_lending_tables(read_lending(spark, location), run_dir(spark, "bucketed"))


def load_lending_tables(spark: SparkSession, location: str, out_dir: str | None = None, batch_id: str | None = None) -> DataFrame:
    """Validate the tables at `location` as one batch and load them into the store in `out_dir`, or an empty one.

    `batch_id` names the load; by default it follows from the rows.
    """
    if out_dir is None:
        return maintain.load_lending_tables(read_lending(spark, location), run_dir(spark, "store"), batch_id or "initial")
    return maintain.load_lending_tables(read_lending(spark, location), out_dir, batch_id)


def refresh_loan_status(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    """Refresh statuses as of the reporting day in the loans table in `out_dir`, or in a new one."""
    return maintain.refresh_loan_status(
        spark, out_dir or run_dir(spark, "loans_versions"), seed=table_path(location, "loans")
    )


def sql_report_suite(spark: SparkSession, location: str) -> DataFrame:
    return publish.sql_report_suite(read_lending(spark, location), run_dir(spark, "reports"))


def export_csv_dataset(spark: SparkSession, location: str) -> DataFrame:
    """Export the top titles as a BI CSV dataset and return the rows read back."""
    top = reports.top_books(read_lending(spark, location))
    return publish.export_dataset(top, f"{run_dir(spark, 'csv')}/top_books", single_file=True)


def export_bi_bundle(spark: SparkSession, location: str) -> DataFrame:
    return publish.export_bi_bundle(read_lending(spark, location), run_dir(spark, "bi_bundle"))


# --- streaming -------------------------------------------------------------

def stream_monthly_loans(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    d = out_dir or run_dir(spark, "stream_monthly_loans")
    loans = streaming.stream_table(spark, table_path(location, "loans"), "loans")
    return streaming.run_monthly_loans(loans, f"{d}/sink", f"{d}/checkpoint")


def stream_assess_fines(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    d = out_dir or run_dir(spark, "stream_assess_fines")
    loans = streaming.stream_table(spark, table_path(location, "loans"), "loans")
    return streaming.run_assess_fines(loans, f"{d}/sink", f"{d}/checkpoint")


def stream_dedupe_loans(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    d = out_dir or run_dir(spark, "stream_dedupe_loans")
    loans = streaming.stream_table(spark, table_path(location, "loans"), "loans")
    return streaming.run_dedupe_loans(loans, f"{d}/sink", f"{d}/checkpoint")


def stream_dashboard_kpis(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    d = out_dir or run_dir(spark, "stream_dashboard_kpis")
    loans = streaming.stream_table(spark, table_path(location, "loans"), "loans")
    fines = streaming.stream_table(spark, table_path(location, "fines"), "fines")
    return streaming.run_dashboard_kpis(loans, fines, f"{d}/sink", f"{d}/checkpoint")


# --- estimates -------------------------------------------------------------

def approx_top_books(spark: SparkSession, location: str) -> DataFrame:
    return approx.approx_top_books(read_lending(spark, location))


def approx_monthly_active_readers(spark: SparkSession, location: str) -> DataFrame:
    return approx.approx_monthly_active_readers(read_table(spark, location, "loans"))


def predict_late_return(spark: SparkSession, location: str) -> DataFrame:
    return late_returns.predict_late_return(read_lending(spark, location))


def overdue_rate_by_genre(spark: SparkSession, location: str) -> DataFrame:
    return analysis.overdue_rate_by_genre(read_lending(spark, location))


def overdue_rate_by_tenure(spark: SparkSession, location: str) -> DataFrame:
    return analysis.overdue_rate_by_tenure(read_lending(spark, location))


def unpaid_fines_aging(spark: SparkSession, location: str) -> DataFrame:
    return analysis.unpaid_fines_aging(read_table(spark, location, "fines"))


def book_availability(spark: SparkSession, location: str) -> DataFrame:
    return analysis.book_availability(read_lending(spark, location))


def reader_late_streaks(spark: SparkSession, location: str) -> DataFrame:
    return analysis.reader_late_streaks(read_lending(spark, location))


def book_shortages(spark: SparkSession, location: str) -> DataFrame:
    return demand.book_shortages(read_lending(spark, location))


def reader_retention(spark: SparkSession, location: str) -> DataFrame:
    return demand.reader_retention(read_table(spark, location, "loans"))


def loans_by_reader_join_check(spark: SparkSession, location: str) -> DataFrame:
    return maintain.loans_by_reader_join_check(read_lending(spark, location), run_dir(spark, "reader_check"))


# --- durations and people ---------------------------------------------------

def days_held_curve(spark: SparkSession, location: str) -> DataFrame:
    return durations.days_held_curve(read_lending(spark, location))


# --- forecasts and corrected copies ------------------------------------------

def forecast_monthly_loans_by_genre(spark: SparkSession, location: str) -> DataFrame:
    return forecast.forecast_monthly_loans_by_genre(read_lending(spark, location))


def remove_rekeyed_loans(spark: SparkSession, location: str) -> DataFrame:
    """Writes loans and fines without the loans entered twice; returns these with their originals."""
    return cleaning.remove_rekeyed_loans(read_lending(spark, location), run_dir(spark, "rekeyed"))


def merge_catalogue_names(spark: SparkSession, location: str) -> DataFrame:
    """Writes genres, publishers and books with one entry per name; returns what became of each entry."""
    return cleaning.merge_catalogue_names(read_lending(spark, location), run_dir(spark, "catalogue"))
