"""The fourteen lending reports against independent DuckDB statements."""

from __future__ import annotations

from dataclasses import replace

import pytest

from circula.operators import reports
from circula.sources.tables import read_lending
from tests.conftest import clean_tables, assert_same, data_dir, duck_for

CASES = [
    ("top_books", reports.TOP_BOOKS_SQL, True),
    ("genre_popularity", reports.GENRE_POPULARITY_SQL, True),
    ("top_readers", reports.TOP_READERS_SQL, True),
    ("overdue_rate", reports.OVERDUE_RATE_SQL, True),
    ("avg_days_held", reports.AVG_DAYS_HELD_SQL, True),
    ("monthly_loans", reports.MONTHLY_LOANS_SQL, True),
    ("never_loaned_books", reports.NEVER_LOANED_BOOKS_SQL, False),
    ("unpaid_fines", reports.UNPAID_FINES_SQL, True),
    ("publisher_book_counts", reports.PUBLISHER_BOOK_COUNTS_SQL, True),
    ("monthly_reader_rank", reports.MONTHLY_READER_RANK_SQL, False),
    ("cumulative_loans", reports.CUMULATIVE_LOANS_SQL, True),
    ("reader_tenure_segments", reports.READER_TENURE_SEGMENTS_SQL, True),
    ("reliable_readers", reports.RELIABLE_READERS_SQL, True),
    ("avg_fine_by_genre", reports.AVG_FINE_BY_GENRE_SQL, True),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, scale, name, sql, ordered):
    location = data_dir(scale)
    lib = read_lending(spark, location)
    df = getattr(reports, name)(lib)
    assert_same(df, duck_for(location), sql, ordered=ordered)


def test_reader_rank(spark):
    location = data_dir("odd")
    df = reports.monthly_reader_rank(read_lending(spark, location))
    assert_same(df, duck_for(location), reports.MONTHLY_READER_RANK_SQL, ordered=False)


def test_reports_on_materialized_distinct_tables(spark, tmp_path):
    from circula.sources.tables import materialize_distinct

    location = data_dir("odd")
    lib = materialize_distinct(read_lending(spark, location), str(tmp_path / "distinct"))
    assert lib.deduplicated
    con = duck_for(location)
    for name, sql, ordered in CASES:
        assert_same(getattr(reports, name)(lib), con, sql, ordered=ordered)


def test_mean_days_held_is_cut_not_rounded(spark):
    # Made-up loans: all were kept 16 days but one, which was back a day earlier: the mean is 15.9999996.
    loans = spark.range(2_500_000).selectExpr(
        "id as loan_id", "1L as book_id", "1L as reader_id", "date'2026-01-01' as loan_date", "date'2026-01-15' as due_date",
        "date_add(date'2026-01-17', if(id = 0, -1, 0)) as return_date", "'returned' as status")
    lib = replace(clean_tables(spark), loans=loans)
    assert reports.avg_days_held(lib).first()[0] == 15


def test_ranks_are_sent_to_the_readers_of_a_month(spark):
    df = reports.monthly_reader_rank(read_lending(spark, data_dir("sf0.001")))
    joins = [line for line in df._jdf.queryExecution().optimizedPlan().toString().splitlines() if "(rank_key#" in line]
    assert joins and all("rightHint=(strategy=broadcast)" in line for line in joins)
