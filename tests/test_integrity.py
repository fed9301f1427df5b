"""Integrity checks, quarantine tags, surrogate ids and column defaults."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from circula.operators import integrity
from circula.operators.defaults import apply_defaults
from circula.operators.ids import assign_ids
from circula.sources import tables
from circula.sources.tables import read_lending
from tests.conftest import assert_same, clean_tables, data_dir, duck_for

CASES = [
    ("check_not_null", integrity.check_not_null, integrity.CHECK_NOT_NULL_SQL),
    ("check_unique_keys", integrity.check_unique_keys, integrity.CHECK_UNIQUE_KEYS_SQL),
    ("check_foreign_keys", integrity.check_foreign_keys, integrity.CHECK_FOREIGN_KEYS_SQL),
    ("check_status_domain", lambda lib: integrity.check_status_domain(lib.loans), integrity.CHECK_STATUS_DOMAIN_SQL),
    ("check_type_bounds", integrity.check_type_bounds, integrity.CHECK_TYPE_BOUNDS_SQL),
    ("integrity_report", integrity.integrity_report, integrity.INTEGRITY_REPORT_SQL),
    ("quarantine_invalid_rows", integrity.quarantine_invalid_rows, integrity.QUARANTINE_INVALID_ROWS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_check_matches_sql(spark, scale, name, fn, sql):
    location = data_dir(scale)
    df = fn(read_lending(spark, location))
    assert_same(df, duck_for(location), sql, ordered=False)


def test_report_has_all_rules(spark):
    report = integrity.integrity_report(read_lending(spark, data_dir("sf0.001")))
    counts = {r["rule"]: r["n"] for r in report.groupBy("rule").agg(F.count("*").alias("n")).collect()}
    assert counts == {"not_null": 28, "unique": 8, "foreign_key": 6, "status_domain": 1,
                      "max_length": 13, "decimal_8_2": 1}


def test_split_puts_every_row_in_one_part(spark):
    lib = read_lending(spark, data_dir("odd"))
    for table in ("loans", "genres", "fines"):
        split = integrity.split_clean_and_quarantined(lib, table)
        assert split.count() == lib.table(table).count()
        tagged = split.where(F.col("quality") == "quarantine").count()
        keys = integrity.quarantine_tags(integrity.tag_rows(lib, table), table).select("row_key").distinct()
        assert tagged >= keys.count() > 0 or table == "genres"


def test_genre_name_repeat_tags_both_ids(spark):
    lib = read_lending(spark, data_dir("sf0.001"))
    tags = integrity.quarantine_tags(integrity.tag_rows(lib, "genres"), "genres")
    dup = tags.where(F.col("column_name") == "genre_name")
    names = lib.genres.join(dup.select(F.col("row_key").alias("genre_id")), "genre_id")
    assert {r.genre_name for r in names.collect()} == {"История"}
    assert dup.count() == 2


def test_assign_ids_dense_in_order(spark):
    rows = [("b", 2), ("a", 1), (None, 5), ("a", 1), ("c", None), ("a", 0)]
    df = spark.createDataFrame(rows, "name string, n int")
    out = assign_ids(df, "id", ["name", "n"], start=10, partitions=3).orderBy("id").collect()
    assert [r.id for r in out] == list(range(10, 16))
    assert [(r.name, r.n) for r in out] == [(None, 5), ("a", 0), ("a", 1), ("a", 1), ("b", 2), ("c", None)]


def test_assign_ids_same_on_any_partitioning(spark):
    df = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 3).alias("g"))
    a = assign_ids(df, "id", ["k"], start=1, partitions=1).orderBy("id").collect()
    b = assign_ids(df.repartition(7), "id", ["k"], start=1, partitions=5).orderBy("id").collect()
    assert a == b
    assert [r.id for r in a] == list(range(1, 5001))


def test_defaults_fill_only_absent_columns(spark):
    batch = spark.createDataFrame([(1, 7, "10.00", None), (2, 8, "20.00", True)],
                                  "fine_id long, loan_id long, amount string, paid boolean")
    out = apply_defaults(batch, "fines", dt.date(2026, 8, 5)).collect()
    assert out[0].issued_date == dt.date(2026, 8, 5) and out[0].paid is None
    assert out[1].paid is True
    assert apply_defaults(batch.drop("paid"), "fines").collect()[0].paid is False


def test_keys_of_large_tables_are_compared_in_bounded_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "KEYED_BYTES", 1000)
    spark.range(20_000).select(F.col("id").alias("loan_id")).write.parquet(str(tmp_path / "loans"))
    spark.range(10_000, 20_002).select(F.col("id").alias("loan_id")).write.parquet(str(tmp_path / "fines"))
    loans, fines = (spark.read.parquet(str(tmp_path / t)) for t in ("loans", "fines"))
    orphans = integrity.orphan_values(fines, "loan_id", loans, "loan_id")
    assert sorted(tuple(r) for r in orphans.collect()) == [(20_000, 1), (20_001, 1)]
    assert orphans.rdd.getNumPartitions() > 8
    assert integrity.repeated_values(loans.union(fines), "loan_id").count() == 10_000


def test_rows_are_not_shuffled_to_meet_few_faulty_values(spark):
    rows = integrity.tag_rows(clean_tables(spark), "loans")
    assert rows.where(F.size("tags") == 0).count() == 2
    assert "Exchange hashpartitioning" not in rows._jdf.queryExecution().executedPlan().toString()
