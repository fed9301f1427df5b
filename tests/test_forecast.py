"""Expected loans per genre, against months kept back and made-up tables."""

import datetime as dt

import pytest

from circula.operators.analysis import monthly_loans_by_genre
from circula.operators.forecast import forecast_monthly_loans_by_genre
from circula.schema import SCHEMAS
from circula.sources.tables import read_lending
from tests.conftest import clean_tables, data_dir


@pytest.mark.parametrize("first", [dt.date(2025, 11, 1), dt.date(2026, 5, 1)])
def test_better_than_repeating_last_year(spark, first):
    lib = read_lending(spark, data_dir("sf0.01"))
    counts = {(r.genre_name, r.loan_month): r.loans_count for r in monthly_loans_by_genre(lib).collect()}
    rows = forecast_monthly_loans_by_genre(lib, first).collect()
    assert len(rows) == 3 * len({genre for genre, month in counts if month < f"{first:%Y-%m}"})
    off = sum(abs(r.expected_loans - counts.get((r.genre_name, r.loan_month), 0)) for r in rows)
    year_ago = {r.loan_month: f"{int(r.loan_month[:4]) - 1}{r.loan_month[4:]}" for r in rows}
    repeated = sum(abs(counts.get((r.genre_name, year_ago[r.loan_month]), 0) - counts.get((r.genre_name, r.loan_month), 0)) for r in rows)
    assert off < 0.8 * repeated
    earlier = lib.replace(loans=lib.loans.where(lib.loans.loan_date < first))
    again = {r[:2]: r.expected_loans for r in forecast_monthly_loans_by_genre(earlier, first).collect()}
    assert again == pytest.approx({r[:2]: r.expected_loans for r in rows})


def test_short_histories(spark):
    lib = clean_tables(spark)
    def expected(days, first, months=2):
        rows = [(n, 1, 1, day, None, None, None) for n, day in enumerate(days)]
        got = forecast_monthly_loans_by_genre(lib.replace(loans=spark.createDataFrame(rows, SCHEMAS["loans"])), first, months).collect()
        return {r.loan_month: r.expected_loans for r in got}
    start = dt.date(2025, 1, 1)
    daily = [start + dt.timedelta(n) for n in range(59)]
    assert expected([], start) == {}
    assert expected(daily, dt.date(2025, 12, 1)) == pytest.approx({"2025-12": 30.4375, "2026-01": 31})  # no December yet: the average
    assert expected(daily, dt.date(2025, 1, 1)) == {}
    assert set(expected([None, start], dt.date(2026, 12, 1), 3)) == {"2026-12", "2027-01", "2027-02"}
