"""Publishing results: CSV datasets for the BI dashboard and catalog tables.

Each function runs its writes when called and returns a small summary
DataFrame (one row per dataset or table) built from the written output.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from circula.operators import metrics, reports, rules
from circula.schema import AS_OF
from circula.session import run_concurrently
from circula.sources.csv import export_csv, read_csv_dataset
from circula.sources.storage import scratch_dir
from circula.sources.tables import Lending, materialize_distinct

# The six datasets of the BI bundle: (name, builder, bounded size).
# Bounded results go out as one file; results that grow with the data keep
# one part file per partition.
BI_BUNDLE = (
    ("top_books", reports.top_books, True),
    ("genre_popularity", reports.genre_popularity, True),
    ("monthly_loans", reports.monthly_loans, True),
    ("top_readers", metrics.top_reader_names, True),
    ("unpaid_fines", metrics.unpaid_fines_by_name, False),
    ("loans_full", rules.loans_full, False),
)


def _summary(spark: SparkSession, rows: list[tuple[str, int]], name: str, count: str) -> DataFrame:
    return spark.createDataFrame(rows, f"{name} string, {count} bigint")


def export_dataset(df: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Export a result as a CSV dataset and return its rows as read back."""
    export_csv(df, path, single_file=single_file)
    return read_csv_dataset(df.sparkSession, path, df.columns)


def export_bi_bundle(lib: Lending, out_dir: str) -> DataFrame:
    """Write the six BI datasets as CSV folders under `out_dir`; dataset, row_count.

    The tables are deduplicated once into a temporary copy and all six
    datasets are built from it, concurrently.
    """
    spark = lib.loans.sparkSession

    def export(tables, name, build, bounded):
        # Data lines are counted on the written files, read back in parallel per part file.
        return name, export_dataset(build(tables), f"{out_dir}/{name}", single_file=bounded).count()

    with scratch_dir(spark, out_dir) as copy:
        tables = materialize_distinct(lib, copy, ("genres", "books", "readers", "loans", "fines"))
        rows = run_concurrently([partial(export, tables, *item) for item in BI_BUNDLE])
    return _summary(spark, rows, "dataset", "row_count")


def save_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Save a result as a catalog table stored at `path`, and read it back."""
    df.write.mode("overwrite").option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


SQL_REPORTS = (
    "top_books", "genre_popularity", "top_readers", "overdue_rate", "avg_days_held", "monthly_loans",
    "never_loaned_books", "unpaid_fines", "publisher_book_counts", "monthly_reader_rank", "cumulative_loans",
    "reader_tenure_segments", "reliable_readers", "avg_fine_by_genre",
)


# Columns that none of these reports reads.
UNREPORTED = ("isbn", "total_copies", "author_id", "email", "phone", "country", "issued_date")


def sql_report_suite(lib: Lending, out_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Run the fourteen reports, save each as a table named after it; report, row_count.

    The tables are deduplicated once into a temporary copy with the columns
    that reports use, and every report reads it; the reports run concurrently.
    """
    spark = lib.loans.sparkSession

    def run(tables, name):
        build = getattr(reports, name)
        df = build(tables, as_of) if name == "reader_tenure_segments" else build(tables)
        return name, save_table(df, name, f"{out_dir}/{name}").count()

    with scratch_dir(spark, out_dir) as copy:
        tables = materialize_distinct(lib, copy, ("genres", "publishers", "books", "readers", "loans", "fines"), UNREPORTED)
        rows = run_concurrently([partial(run, tables, name) for name in SQL_REPORTS])
    return _summary(spark, rows, "report", "row_count")


# --- the same results as DuckDB SQL, over views named after the tables -----

def _count_of(sql: str) -> str:
    return f"(SELECT count(*) FROM ({sql.strip()}))::BIGINT"


SQL_REPORT_SUITE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, {_count_of(getattr(reports, name.upper() + '_SQL'))} AS row_count"
    for name in SQL_REPORTS
)

EXPORT_BI_BUNDLE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS dataset, {_count_of(sql)} AS row_count"
    for name, sql in (
        ("top_books", reports.TOP_BOOKS_SQL),
        ("genre_popularity", reports.GENRE_POPULARITY_SQL),
        ("monthly_loans", reports.MONTHLY_LOANS_SQL),
        ("top_readers", metrics.TOP_READER_NAMES_SQL),
        ("unpaid_fines", metrics.UNPAID_FINES_BY_NAME_SQL),
        ("loans_full", rules.LOANS_FULL_SQL),
    )
)

EXPORT_TOP_BOOKS_SQL = (
    "SELECT title, times_loaned::VARCHAR AS times_loaned FROM (" + reports.TOP_BOOKS_SQL.strip() + ")"
)
