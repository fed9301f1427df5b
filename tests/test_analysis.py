"""Metrics, dashboard measures, rules and further analyses against DuckDB statements."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest

from circula.operators import analysis, dashboard, demand
from circula.sources.tables import read_lending
from tests.conftest import assert_same, clean_tables, data_dir, duck_for


def test_top_reader_names_by_genre(spark):
    location = data_dir("odd")
    df = analysis.top_reader_names_by_genre(read_lending(spark, location))
    assert_same(df, duck_for(location), analysis.TOP_READER_NAMES_BY_GENRE_SQL, ordered=True)


def test_availability_and_streaks_by_hand(spark):
    # Made-up loans: reader 1 returns late, late, on time, late; reader 2 is late twice on one day.
    d = dt.date
    rows = [(i, 1, reader, d(2026, 1, 1), d(2026, 1, 15), back, "returned") for i, reader, back in [
        (1, 1, d(2026, 1, 16)), (2, 1, d(2026, 1, 17)), (3, 1, d(2026, 1, 10)), (4, 1, d(2026, 1, 18)), (5, 2, d(2026, 1, 20)), (6, 2, d(2026, 1, 20))]]
    rows += [(7 + i, 2, 2, d(2026, 2, 1), d(2026, 2, 15), None, "active") for i in range(2)] + [(9, 2, 2, d(2026, 2, 1), None, d(2026, 8, 5), "returned")]
    clean = clean_tables(spark)
    lib = replace(clean, loans=spark.createDataFrame(rows, clean.loans.schema))
    assert [tuple(r) for r in analysis.reader_late_streaks(lib).collect()] == [(1, "Kim Lake", 3), (2, "Sam Hill", 2)]
    got = {r.book_id: (r.copies_out, r.copies_on_hand, r.over_lent) for r in analysis.book_availability(lib).collect()}
    assert got == {1: (0, 2, False), 2: (2, -1, True)}


def test_shortages_and_retention_by_hand(spark):
    # Made-up loans of book 1 (two copies): both out on 3 and 4 January; one loan comes back on its first day.
    d = dt.date
    rows = [(1, 1, 1, d(2025, 1, 1), None, d(2025, 1, 5), "returned"), (2, 1, 2, d(2025, 1, 3), None, d(2025, 1, 9), "returned"),
            (3, 1, 2, d(2025, 1, 3), None, d(2025, 1, 3), "returned"), (4, 1, 1, d(2025, 3, 31), None, d(2025, 4, 1), "returned")]
    clean = clean_tables(spark)
    lib = replace(clean, loans=spark.createDataFrame(rows, clean.loans.schema))
    assert [tuple(r) for r in demand.book_shortages(lib).collect()] == [(1, "Harbour", 2, 2, 2)]
    assert [tuple(r) for r in demand.book_shortages(lib, d(2025, 1, 4), d(2025, 1, 4)).collect()] == [(1, "Harbour", 2, 1, 2)]
    got = [(r.cohort_month, r.months_since, r.active_readers, str(r.retained_pct)) for r in demand.reader_retention(lib.loans).collect()]
    assert got == [("2025-01", 0, 2, "100.00"), ("2025-01", 2, 1, "50.00")]
