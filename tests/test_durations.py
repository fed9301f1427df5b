"""The days-held curve against a hand-worked table and DuckDB."""

import datetime as dt

import pytest

from circula.operators.durations import DAYS_HELD_CURVE_SQL, days_held_curve
from circula.schema import SCHEMAS
from circula.sources.tables import read_lending
from tests.conftest import assert_same, clean_tables, data_dir, duck_for


def test_hand_worked_curve(spark):
    start = dt.date(2026, 7, 1)
    day = lambda n: start + dt.timedelta(n)
    # Made-up loans as of 31 July: returned after 5, 5, 10 and 20 days, out for 10 and 30 days, and rows that tell nothing.
    loans = [(1, 1, 1, start, day(14), day(5), "returned"), (2, 1, 1, start, day(14), day(5), "returned"), (3, 2, 1, start, day(14), day(10), None),
             (4, 1, 1, start, day(14), day(20), "returned"), (5, 1, 1, day(20), day(34), None, "active"), (6, 1, 1, start, day(14), day(40), "returned"),
             (7, 1, 1, start, day(14), None, "returned"), (8, 1, 1, start, day(14), day(-1), "returned"), (9, 1, 1, day(31), day(45), None, "active"),
             (10, 9, 1, start, day(14), day(3), "returned")]
    lib = clean_tables(spark).replace(loans=spark.createDataFrame(loans + loans[:1], SCHEMAS["loans"]))
    got = [tuple(r) for r in days_held_curve(lib, day(30)).orderBy("days_held").collect()]
    want = [("Essays", 5, 6, 2, 4 / 6), ("Essays", 10, 4, 1, 4 / 6 * 3 / 4), ("Essays", 20, 2, 1, 4 / 6 * 3 / 4 / 2)]
    assert [r[:4] for r in got] == [r[:4] for r in want]
    assert [r[4] for r in got] == pytest.approx([r[4] for r in want])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_curve_equals_sql(spark, scale):
    assert_same(days_held_curve(read_lending(spark, data_dir(scale))), duck_for(data_dir(scale)), DAYS_HELD_CURVE_SQL, ordered=False)
