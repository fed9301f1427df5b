"""Exact rounding helpers against Python's rational arithmetic."""

from __future__ import annotations

import random
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from circula.functions.columns import full_name, is_late, pct_half_even, pct_half_up, ratio_half_even, ratio_half_up


def _half_up(x: Fraction, scale: int) -> Decimal:
    q = abs(x) * 10**scale
    units = int(q) + (1 if q - int(q) >= Fraction(1, 2) else 0)
    return Decimal((-1 if x < 0 else 1) * units).scaleb(-scale)


def _half_even(x: Fraction, scale: int) -> float:
    return round(x * 10**scale) / 10**scale  # round() on a Fraction is exact, ties to even


def _cases():
    rng = random.Random(7)
    cases = [(1, 32), (1, 8), (-5, 2), (5, 2), (7, 2), (-7, 2), (0, 3), (2, 3), (10**12, 3), (125, 1000)]
    cases += [(rng.randint(-10**9, 10**9), rng.randint(1, 10**6)) for _ in range(300)]
    return cases


def test_ratio_rounding_matches_fractions(spark):
    df = spark.createDataFrame(_cases(), "n long, d long")
    out = df.select(
        "n", "d",
        ratio_half_up(F.col("n"), F.col("d"), 2).alias("up2"),
        ratio_half_up(F.col("n"), F.col("d"), 6).alias("up6"),
        ratio_half_even(F.col("n"), F.col("d"), 1).alias("even1"),
        ratio_half_even(F.col("n"), F.col("d"), 2).alias("even2"),
    ).collect()
    for r in out:
        x = Fraction(r.n, r.d)
        assert r.up2 == _half_up(x, 2), (r.n, r.d)
        assert r.up6 == _half_up(x, 6), (r.n, r.d)
        assert r.even1 == _half_even(x, 1), (r.n, r.d)
        assert r.even2 == _half_even(x, 2), (r.n, r.d)


def test_percentages_and_zero_denominators(spark):
    df = spark.createDataFrame([(1, 32), (0, 0), (3, None), (2, 3)], "a long, b long")
    out = df.select(pct_half_up(F.col("a"), F.col("b")).alias("up"),
                    pct_half_even(F.col("a"), F.col("b"), 2).alias("even")).collect()
    assert [(r.up, r.even) for r in out] == [
        (Decimal("3.13"), 3.12), (None, None), (None, None), (Decimal("66.67"), 66.67)]


def test_names_and_lateness_with_nulls(spark):
    # Made-up names with stray spaces and a missing part.
    df = spark.createDataFrame([(" Вера", "Белова ", "2026-01-02", "2026-01-01"), (None, "Котов", None, "2026-01-01")],
                               "first_name string, last_name string, return_date string, due_date string")
    out = df.select(full_name().alias("n"), is_late(F.to_date("return_date"), F.to_date("due_date")).alias("late"))
    assert [tuple(r) for r in out.collect()] == [(" Вера Белова ", True), (None, False)]
