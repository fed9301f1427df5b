"""Streaming jobs: rows arrive in shuffled files, repeated across files, with restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from circula.operators import dashboard, reports
from circula.sources.tables import read_lending
from circula.streaming import lending as S
from tests.conftest import data_dir


def _arrivals(spark, table, src, parts, only=None):
    """Split a table into `parts` Parquet files in shuffled order; every 7th row is sent twice.

    `only` writes just those parts, so a later call can deliver the rest.
    """
    df = spark.read.parquet(os.path.join(data_dir("odd"), f"{table}.parquet"))
    again = df.where(F.xxhash64(*df.columns) % 7 == 0)
    both = df.unionByName(again).withColumn("_part", (F.abs(F.xxhash64(*df.columns, F.rand(3))) % parts))
    for p in only if only is not None else range(parts):
        both.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(f"{src}/{table}")


def _stream(spark, src, table, files_per_trigger=2):
    return S.stream_table(spark, f"{src}/{table}", table, files_per_trigger)


def test_monthly_loans_with_restart(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    lib = read_lending(spark, data_dir("odd"))
    want = reports.monthly_loans(lib).collect()
    # The first run sees three of six files; the restart picks up the rest from the checkpoint.
    _arrivals(spark, "loans", src, 6, only=[0, 1, 2])
    early = S.run_monthly_loans(_stream(spark, src, "loans", 1), f"{out}/sink", f"{out}/ck").collect()
    assert sum(r.loans_count for r in early) < sum(r.loans_count for r in want)
    _arrivals(spark, "loans", src, 6, only=[3, 4, 5])
    got = S.run_monthly_loans(_stream(spark, src, "loans"), f"{out}/sink", f"{out}/ck")
    assert got.collect() == want
    again = S.run_monthly_loans(_stream(spark, src, "loans"), f"{out}/sink", f"{out}/ck")
    assert again.collect() == want


def test_dedupe_loans_keeps_each_row_once(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    _arrivals(spark, "loans", src, 4)
    lib = read_lending(spark, data_dir("odd"))
    got = S.run_dedupe_loans(_stream(spark, src, "loans", 1), f"{out}/sink", f"{out}/ck")
    assert sorted(got.collect()) == sorted(lib.loans.distinct().collect())


def test_dashboard_kpis_from_two_streams(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    _arrivals(spark, "loans", src, 4)
    _arrivals(spark, "fines", src, 3)
    lib = read_lending(spark, data_dir("odd"))
    got = S.run_dashboard_kpis(_stream(spark, src, "loans"), _stream(spark, src, "fines"),
                               f"{out}/sink", f"{out}/ck")
    assert got.collect() == dashboard.dashboard_kpis(lib).collect()


def test_dashboard_kpis_go_on_after_a_stop_without_a_state_store(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    run = lambda: S.run_dashboard_kpis(_stream(spark, src, "loans", 1), _stream(spark, src, "fines", 1), f"{out}/sink", f"{out}/ck").collect()
    _arrivals(spark, "loans", src, 4, only=[0, 1])
    _arrivals(spark, "fines", src, 4, only=[0])
    want = dashboard.dashboard_kpis(read_lending(spark, data_dir("odd"))).collect()
    assert run()[0].total_loans < want[0].total_loans
    _arrivals(spark, "loans", src, 4, only=[0, 2, 3])  # the first file comes again
    _arrivals(spark, "fines", src, 4, only=[1, 2, 3])
    assert run() == want and run() == want
    assert not os.path.exists(f"{out}/ck/state")  # memory does not grow with the loans that have arrived
