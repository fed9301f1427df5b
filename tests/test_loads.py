"""Loads into a store that already holds rows: whole, once, and checked by key filters."""

import datetime as dt

from pyspark.sql import functions as F

from circula.operators.key_filters import build_filter, may_hold
from circula.plans import jobs, maintain
from circula.schema import TABLES
from circula.sources import loads
from circula.sources.tables import table_path
from tests.conftest import clean_tables


def write_tables(lib, location, **changed):
    for t in TABLES:
        changed.get(t, lib.table(t)).write.parquet(table_path(location, t))
    return location


def later_tables(spark):
    """As `clean_tables`, with ids of its own in every table."""
    clean = clean_tables(spark)
    moved = {t: clean.table(t) for t in TABLES}
    for t, keys in {"authors": ["author_id"], "genres": ["genre_id"], "publishers": ["publisher_id"], "readers": ["reader_id"],
                    "books": ["book_id", "author_id"], "loans": ["loan_id", "book_id", "reader_id"], "fines": ["fine_id", "loan_id"]}.items():
        for key in keys:
            moved[t] = moved[t].withColumn(key, F.col(key) + 100)
    moved["genres"] = moved["genres"].withColumn("genre_name", F.lit("Atlases"))
    return clean, moved  # books keep their old genre and publisher, which are stored already


def test_filters_never_miss_a_key_and_rarely_pass_others(spark):
    keys = spark.range(0, 60_000, 3).select(F.col("id").alias("k"))
    filters = build_filter(keys, 20_000).withColumn("load", F.lit("a")).unionByName(
        build_filter(spark.range(10**6, 10**6 + 50).select(F.col("id").alias("k")), 50).withColumn("load", F.lit("b")))
    found = may_hold(spark.range(60_000).select(F.col("id").alias("k")).unionByName(keys.limit(0)), filters)
    through = {r.k for r in found.where("load = 'a'").collect()}
    assert through >= set(range(0, 60_000, 3))
    assert len(through) - 20_000 < 0.08 * 40_000
    words = spark.createDataFrame([("é",), ("b",), (None,)], "k string")
    assert {r.k for r in may_hold(words, build_filter(words, 2)).collect()} == {"é", "b"}


def test_second_load_is_added_and_a_rerun_is_not(spark, tmp_path):
    clean, moved = later_tables(spark)
    first = write_tables(clean, str(tmp_path / "a"))
    second = write_tables(clean, str(tmp_path / "b"), **moved)
    store = str(tmp_path / "store")
    for location in (first, second, first):
        assert all(r.written for r in jobs.load_lending_tables(spark, location, store).collect())
    assert sorted(r.loan_id for r in loads.read_stored(spark, store, "loans").collect()) == [1, 2, 101, 102]
    clash = write_tables(clean, str(tmp_path / "c"), readers=clean.readers.withColumn("last_name", F.lit("Other")))
    report = {r.table_name: r for r in jobs.load_lending_tables(spark, clash, store).collect()}
    assert not any(r.written for r in report.values()) and report["readers"].violations == 2
    assert loads.read_stored(spark, store, "readers").count() == 4


def test_fines_of_a_second_period_are_added(spark, tmp_path):
    clean = clean_tables(spark)
    first = write_tables(clean, str(tmp_path / "a"))
    more = clean.loans.unionByName(clean.loans.withColumn("loan_id", F.col("loan_id") + 100))
    second = write_tables(clean, str(tmp_path / "b"), loans=more)
    out = str(tmp_path / "out")
    ids = [sorted(r.loan_id for r in jobs.assess_fines(spark, location, out).collect()) for location in (first, second, first, second)]
    assert ids == [[1], [101], [1], [101]]
    stored = spark.read.parquet(f"{out}/fines").select("fine_id", "loan_id").collect()
    assert sorted(map(tuple, stored)) == [(1, 1), (2, 1), (3, 101)]  # the stored fine, then one for each call


def test_a_return_in_two_batches_is_fined_once(spark, tmp_path):
    root, fines = str(tmp_path / "loans"), str(tmp_path / "fines")
    clean, day = clean_tables(spark), dt.date(2026, 8, 20)
    maintain.store_loans(clean.loans, root, "initial")
    returns = spark.createDataFrame([(2, day), (1, day)], "loan_id long, return_date date")
    taken = [[(r.loan_id, r.days_late) for r in maintain.record_returns(returns, root, fines, batch).collect()] for batch in ("1", "2", "1")]
    assert taken == [[(2, 5)], [], [(2, 5)]]  # loan 1 was back before
    assert spark.read.parquet(fines).count() == 1
    assert maintain.current_loans(spark, root).where("loan_id = 1").first().return_date == dt.date(2026, 1, 18)


def test_readers_see_whole_loads_only(spark, tmp_path):
    store, (clean, moved) = str(tmp_path), later_tables(spark)
    count = lambda: [loads.read_stored(spark, store, t).count() for t in TABLES]
    loads.write_batch(clean.loans, store, "loans", "1")  # breaks off
    assert count() == [0] * 7
    loads.load_tables({t: clean.table(t) for t in TABLES}, store, "1")
    before, opened = count(), loads.read_stored(spark, store, "loans")
    loads.write_batch(moved["loans"], store, "loans", "2")
    assert count() == before
    loads.load_tables(moved, store, "2")
    loads.load_tables(moved, store, "2")
    assert count() == [2 * n for n in before] and opened.count() == before[TABLES.index("loans")]


def test_stored_rows_are_read_only_where_a_filter_lets_values_through(spark, tmp_path, monkeypatch):
    store, clean = str(tmp_path), clean_tables(spark)
    for load in range(4):
        ids = F.explode(F.sequence(F.lit(load * 1000).cast("long"), F.lit(load * 1000 + 499).cast("long")))
        loans = clean.loans.where("loan_id = 1").withColumn("loan_id", ids)
        loads.load_tables({"loans": loans}, store, str(load))
    read, plain = [], loads._read
    monkeypatch.setattr(loads, "_read", lambda spark, store, table, names: read.extend(names) or plain(spark, store, table, names))
    wanted = spark.createDataFrame([(2100,), (2100,), (None,), (77_000,)], "k long")
    assert [r.k for r in loads.stored_values(wanted, store, "loans", "loan_id").collect()] == [2100]
    assert "2" in read and len(read) < 4
    assert loads.stored_values(wanted, store, "loans", "loan_id", but="2").collect() == []
