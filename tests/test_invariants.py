"""Totals that different reports must agree on."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from circula.operators import analysis, dashboard, reports
from circula.sources.tables import read_lending
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def lib(spark):
    return read_lending(spark, data_dir("sf0.01"))


def total(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_loan_totals_agree(lib):
    distinct_loans = lib.loans.distinct().count()
    assert total(reports.monthly_loans(lib), "loans_count") == distinct_loans
    assert reports.cumulative_loans(lib).collect()[-1].running_total == distinct_loans
    assert dashboard.dashboard_kpis(lib).first().total_loans == distinct_loans
    with_genre = lib.loans.distinct().join(lib.books.distinct(), "book_id").join(lib.genres, "genre_id").count()
    assert total(reports.genre_popularity(lib), "total_loans") == with_genre


def test_fine_totals_agree(lib):
    totals = dashboard.fine_totals(lib.fines).first()
    monthly = analysis.monthly_fines_issued(lib.fines)
    assert total(monthly, "issued_amount") == totals.accrued_amount
    assert total(monthly, "unpaid_amount") == totals.unpaid_amount
    assert dashboard.dashboard_kpis(lib).first().unpaid_amount == totals.unpaid_amount
    joined = (lib.fines.distinct().where("paid = false").join(lib.loans.distinct(), "loan_id")
              .join(lib.readers.distinct(), "reader_id"))
    assert total(reports.unpaid_fines(lib), "unpaid_fines") == total(joined, "amount")
    aging = analysis.unpaid_fines_aging(lib.fines)
    assert total(aging, "unpaid_amount") == totals.unpaid_amount


def test_reader_totals_agree(lib):
    readers = lib.readers.distinct().count()
    assert total(reports.reader_tenure_segments(lib), "readers_count") == readers
    summary = analysis.reader_account_summary(lib)
    assert summary.count() == lib.readers.select("reader_id").distinct().count()
    known = lib.loans.distinct().join(lib.readers.select("reader_id").distinct(), "reader_id").count()
    assert total(summary, "loans_count") == known
