"""Estimates against exact answers computed by brute force."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from circula.operators import approx, reports
from circula.sources.tables import read_lending
from tests.conftest import data_dir, duck_for


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_active_readers_within_five_percent(spark, scale):
    location = data_dir(scale)
    lib = read_lending(spark, location)
    got = {r.loan_month: r.active_readers for r in approx.approx_monthly_active_readers(lib.loans).collect()}
    want = dict(duck_for(location).execute(approx.EXACT_MONTHLY_ACTIVE_READERS_SQL).fetchall())
    assert got.keys() == want.keys()
    for month, exact in want.items():
        assert abs(got[month] - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_top_books_within_bounds(spark, scale):
    lib = read_lending(spark, data_dir(scale))
    titles = lib.distinct("books", "title").where(F.col("title").isNotNull())
    exact = {r.title: r.n for r in reports.loans_per_book(lib).join(titles, "book_id")
             .groupBy("title").agg(F.sum("n_loans").alias("n")).collect()}
    total = sum(exact.values())
    c10 = sorted(exact.values(), reverse=True)[9]
    got = approx.approx_top_books(lib).collect()
    assert len(got) == 10 and len({r.title for r in got}) == 10
    for r in got:
        assert abs(r.times_loaned - exact[r.title]) <= 0.001 * total
        assert exact[r.title] >= c10 - 0.002 * total
    must = {t for t, c in exact.items() if c > c10 + 0.002 * total}
    assert must <= {r.title for r in got}


def test_frequent_items_bound_with_few_counters(spark):
    # Skewed made-up items: two heavy items and a long tail of more items than the sketch tracks.
    rows = [("heavy",)] * 4000 + [(f"t{i % 3000}",) for i in range(6000)] + [("mid",)] * 1500 + [(None,)] * 9000
    df = spark.createDataFrame(rows, "item string").repartition(4)
    tracked = 100
    got = {r.item: r["count"] for r in approx.frequent_items(df, "item", 2, tracked).collect()}
    slack = 11_500 * 3.5 / tracked
    assert got.keys() == {"heavy", "mid"}
    assert abs(got["heavy"] - 4000) <= slack and abs(got["mid"] - 1500) <= slack
