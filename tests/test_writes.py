"""Jobs that write: CSV exports, stored tables, loads, appends, refreshes and merges."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import io
import os

import pytest
from pyspark.sql import functions as F

from circula.operators import reports
from circula.plans import maintain, publish
from circula.schema import SCHEMAS, TABLES
from circula.sources import storage
from circula.sources.tables import Lending, read_lending
from tests.conftest import assert_same, clean_tables, data_dir, duck_for


def _parts(path):
    return sorted(glob.glob(os.path.join(path, "part-*")))


def test_bi_bundle_counts(spark, tmp_path):
    lib = read_lending(spark, data_dir("sf0.001"))
    out = publish.export_bi_bundle(lib, str(tmp_path / "bundle"))
    counts = {r.dataset: r.row_count for r in out.collect()}
    assert counts["top_books"] == 10 and counts["loans_full"] == lib.loans.distinct().count()
    assert counts["monthly_loans"] == reports.monthly_loans(lib).count()
    assert set(os.listdir(tmp_path / "bundle")) == set(counts)  # the temporary copy is gone


def test_versioned_table_and_refresh_rerun(spark, tmp_path):
    root = str(tmp_path / "loans")
    seed = os.path.join(data_dir("sf0.001"), "loans.parquet")
    first = maintain.refresh_loan_status(spark, root, dt.date(2026, 8, 5), seed=seed).count()
    assert first > 0
    assert maintain.refresh_loan_status(spark, root, dt.date(2026, 8, 5), seed=seed).count() == 0
    stored = maintain.current_loans(spark, root)
    assert stored.count() == spark.read.parquet(seed).distinct().count()
    assert stored.where(~F.col("status").isin("returned", "overdue", "active")).count() == 0
    later = maintain.refresh_loan_status(spark, root, dt.date(2026, 9, 1), seed=seed)
    assert later.where(F.col("new_status") != "overdue").count() == 0
    newest = storage.list_dirs(spark, storage.current_path(spark, root))
    assert 0 < len(newest) < len(storage.current_partitions(spark, root))  # months without a change are not written
    assert maintain.current_loans(spark, root).drop("status").exceptAll(stored.drop("status")).isEmpty()


def test_upsert_any_split_and_rerun(spark, tmp_path):
    lib = read_lending(spark, data_dir("sf0.001"))
    want = reports.monthly_loans(lib).collect()
    loans = lib.loans.distinct()
    for split in (0, 4000, 7990, 10**9):
        root = str(tmp_path / f"m{split}")
        storage.commit_version(maintain.monthly_counts(loans.where(F.col("loan_id") <= split)), root, "initial")
        got = maintain.upsert_monthly_loans(loans.where(F.col("loan_id") > split), root, "b1").collect()
        again = maintain.upsert_monthly_loans(loans.where(F.col("loan_id") > split), root, "b1").collect()
        assert got == want and again == want


def test_append_batch_ids_and_rerun(spark, tmp_path):
    root = str(tmp_path / "loans")
    lib = read_lending(spark, data_dir("sf0.001"))
    loans = lib.loans.distinct()
    cut = F.lit("2026-07-01").cast("date")
    loans.where(F.col("loan_date") < cut).write.parquet(f"{root}/batch=base")
    top = loans.where(F.col("loan_date") < cut).agg(F.max("loan_id")).first()[0]
    batch = loans.where(F.col("loan_date") >= cut).drop("loan_id")
    out = maintain.append_loan_batch(root, batch, "july").collect()
    ids = sorted(r.loan_id for r in out)
    assert ids == list(range(top + 1, top + 1 + batch.count()))
    maintain.append_loan_batch(root, batch, "july")
    assert spark.read.parquet(root).count() == loans.count()
    dates = [r.loan_date for r in sorted(out, key=lambda r: r.loan_id)]
    assert dates == sorted(dates)


def test_load_refuses_dirty_and_takes_clean(spark, tmp_path):
    dirty = read_lending(spark, data_dir("sf0.001"))
    out = maintain.load_lending_tables(dirty, str(tmp_path / "s1"), "b").collect()
    assert not any(r.written for r in out) and sum(r.violations for r in out) > 0
    clean = clean_tables(spark)
    store = str(tmp_path / "s2")
    for _ in range(2):
        out = {r.table_name: r for r in maintain.load_lending_tables(clean, store, "first").collect()}
    assert all(r.written and r.violations == 0 for r in out.values())
    for t in TABLES:
        assert maintain.read_stored(spark, store, t).count() == clean.table(t).count()


def test_later_loads_are_checked_against_stored_rows(spark, tmp_path):
    store, first = str(tmp_path / "s"), clean_tables(spark)
    maintain.load_lending_tables(first, store, "1")
    repeated = maintain.load_lending_tables(first, store, "01").collect()
    assert not any(r.written for r in repeated) and sum(r.violations for r in repeated) > 0
    none = {t: first.table(t).limit(0) for t in TABLES}
    later = first.loans.withColumn("loan_id", F.col("loan_id") + 100)
    out = maintain.load_lending_tables(Lending(**none | {"loans": later}), store, "july").collect()
    assert all(r.violations == 0 for r in out)
    assert maintain.read_stored(spark, store, "loans").count() == 2 * first.loans.count()


def test_dedupe_and_read_tables(spark, tmp_path):
    lib = read_lending(spark, data_dir("odd"))
    out = {r.table_name: r for r in maintain.dedupe_lending_tables(lib, str(tmp_path / "d")).collect()}
    assert out["loans"].rows_in > out["loans"].rows_out == lib.loans.distinct().count()
    counts = {r.table_name: r.row_count for r in maintain.read_lending_tables(spark, data_dir("odd")).collect()}
    assert counts["loans"] == lib.loans.count()


def test_read_tables_fails_on_wrong_type(spark, tmp_path):
    loc = str(tmp_path / "bad")
    for t in TABLES:
        df = spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{t}.parquet"))
        if t == "loans":
            df = df.withColumn("loan_date", F.col("loan_date").cast("string"))
        df.write.parquet(f"{loc}/{t}.parquet")
    with pytest.raises(ValueError):
        maintain.read_lending_tables(spark, loc)


def test_bucketed_copy_groups_like_loans(spark, tmp_path):
    lib = read_lending(spark, data_dir("sf0.001"))
    copy = maintain.bucket_lending_tables(lib, str(tmp_path / "b"), buckets=4)
    assert sorted(copy.collect()) == sorted(lib.loans.collect())
    grouped = spark.table("loans_by_reader").groupBy("reader_id").count()
    plan = grouped._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan
    assert sorted(grouped.collect()) == sorted(lib.loans.groupBy("reader_id").count().collect())


def test_create_tables_then_load(spark, tmp_path):
    loc = str(tmp_path / "lib")
    names = maintain.create_tables(spark, loc)
    assert names == list(TABLES)
    for t in TABLES:
        assert spark.table(t).schema == SCHEMAS[t] and spark.table(t).count() == 0
    clean_tables(spark).genres.write.mode("append").insertInto("genres")
    assert [r.genre_name for r in read_lending(spark, loc).genres.collect()] == ["Essays"]


def test_first_append_to_empty_store(spark, tmp_path):
    lib = read_lending(spark, data_dir("sf0.001"))
    batch = lib.loans.distinct().where(F.col("loan_date") >= F.lit("2026-07-01").cast("date")).drop("loan_id")
    out = maintain.append_loan_batch(str(tmp_path / "empty"), batch, "first")
    assert sorted(r.loan_id for r in out.collect()) == list(range(1, batch.count() + 1))


def test_older_batch_keeps_its_ids_and_a_stopped_one_is_written_anew(spark, tmp_path):
    root = str(tmp_path / "loans")
    batch = read_lending(spark, data_dir("sf0.001")).loans.drop("loan_id").limit(40)
    os.makedirs(f"{root}/batch=1/_temporary")  # as a first write that was stopped leaves it
    first = sorted(maintain.append_loan_batch(root, batch, "1").collect())
    for name in ("01", "july"):
        maintain.append_loan_batch(root, batch, name)
    assert sorted(maintain.append_loan_batch(root, batch, "1").collect()) == first
    stored = maintain.read_stored(spark, str(tmp_path), "loans")
    assert stored.count() == stored.select("loan_id").distinct().count() == 120


@pytest.mark.parametrize("change", ["type", "column"])
def test_one_bad_file_among_good_ones_fails(spark, tmp_path, change):
    loc = str(tmp_path / "mixed")
    for t in TABLES:
        df = spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{t}.parquet")).limit(50)
        df.write.parquet(f"{loc}/{t}.parquet")
        if t == "loans":
            bad = df.withColumn("due_date", F.col("due_date").cast("string")) if change == "type" else df.drop("due_date")
            bad.write.mode("append").parquet(f"{loc}/{t}.parquet")
    with pytest.raises(Exception, match="(?i)due_date|merge"):
        maintain.read_lending_tables(spark, loc)


def test_copy_by_reader_is_grouped_and_joined_as_it_lies(spark, tmp_path):
    lib = read_lending(spark, data_dir("odd"))
    out = maintain.loans_by_reader_join_check(lib, str(tmp_path))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert_same(out, duck_for(data_dir("odd")), maintain.LOANS_BY_READER_JOIN_CHECK_SQL, ordered=False)
    assert plan.count("Exchange hashpartitioning(reader_id") == 2  # readers, and loans for the comparison


def test_further_batch_keeps_what_fits(spark, tmp_path):
    store, refused, clean = str(tmp_path / "s"), str(tmp_path / "r"), clean_tables(spark)
    maintain.load_lending_tables(clean, store, "first")
    day = dt.date(2026, 7, 1)
    # Made-up rows: a stored id, a reader without a date, loans of new and refused readers, fines of new and refused loans.
    batch = {
        "readers": [(1, "Kim", "Lake", None, None, day), (3, "Lou", "Fen", None, None, day), (4, "Max", "Dale", None, None, None)],
        "loans": [(10, 1, 3, day, day, None, "active"), (11, 1, 4, day, day, None, "active"), (12, 9, 1, day, day, None, "lost")],
        "fines": [(5, 10, 1, day, False), (6, 11, 1, day, False)],
    }
    frames = {t: spark.createDataFrame(rows, SCHEMAS[t]) for t, rows in batch.items() if t != "fines"}
    frames["fines"] = spark.createDataFrame(batch["fines"], "fine_id long, loan_id long, amount int, issued_date date, paid boolean").withColumn(
        "amount", F.col("amount").cast("decimal(10,2)"))
    want = [("fines", 5, True), ("fines", 6, False), ("loans", 10, True), ("loans", 11, False), ("loans", 12, False),
            ("readers", 1, False), ("readers", 3, True), ("readers", 4, False)]
    for _ in range(2):
        assert sorted(tuple(r) for r in maintain.load_further_batch(frames, store, refused, "next").collect()) == want
    assert maintain.read_stored(spark, store, "loans").count() == clean.loans.count() + 1
    broken = {r.loan_id: sorted(r.broken) for r in spark.read.parquet(f"{refused}/loans").collect()}
    assert broken == {11: ["foreign_key:reader_id"], 12: ["foreign_key:book_id", "status_domain:status"]}


def test_returns_close_loans_and_fine_once(spark, tmp_path):
    loans, fines = str(tmp_path / "loans"), str(tmp_path / "fines")
    d = dt.date
    rows = [(1, 1, 1, d(2026, 6, 1), d(2026, 6, 15), None, "active"), (2, 1, 1, d(2026, 6, 20), None, None, "overdue"), (3, 1, 1, d(2026, 5, 1), d(2026, 5, 15), None, "lost")]
    maintain.store_loans(spark.createDataFrame(rows, SCHEMAS["loans"]), loans, "initial")
    returns = spark.createDataFrame([(1, d(2026, 6, 18)), (1, d(2026, 6, 19)), (2, d(2026, 7, 1)), (99, d(2026, 7, 1))], "loan_id long, return_date date")
    for _ in range(2):
        out = sorted((r.loan_id, r.return_date, r.days_late, str(r.fine_amount)) for r in maintain.record_returns(returns, loans, fines, "july").collect())
        assert out == [(1, d(2026, 6, 18), 3, "30.00"), (2, d(2026, 7, 1), 0, "0.00")]
    assert {r.loan_id: r.status for r in maintain.current_loans(spark, loans).collect()} == {1: "returned", 2: "returned", 3: "lost"}
    assert [(r.fine_id, r.loan_id, str(r.amount), r.paid) for r in maintain.read_stored(spark, str(tmp_path), "fines").collect()] == [(1, 1, "30.00", False)]
