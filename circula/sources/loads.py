"""A store of lending tables that readers see only in whole loads.

    <store>/<table>/batch=<load>/            the rows a load brought
    <store>/<table>/_filters/batch=<load>/   Bloom filters of its keys
    <store>/_loads/                          the log: which batches may be read

A load writes its batches first and then one new version of the log that names
them, which is a single atomic step. Until then readers find the old state,
and a load that broke off is simply run again. Stored files are never changed,
so a table opened before a load ends stays as it was.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circula.operators.key_filters import FILTER_SCHEMA, build_filter, may_hold
from circula.schema import SCHEMAS, TABLES, UNIQUE
from circula.session import shared_dir
from circula.sources import storage

LOG_SCHEMA = "table_name string, batch string"


def readable_batches(spark: SparkSession, store_dir: str) -> list[tuple[str, str]]:
    """(table, load) of every batch that readers may see. A store without a log shows all complete batches."""
    if storage.versions(spark, f"{store_dir}/_loads"):
        return [tuple(r) for r in storage.read_current(spark, f"{store_dir}/_loads", LOG_SCHEMA).collect()]
    return [(t, name.removeprefix("batch=")) for t in TABLES for name in storage.list_dirs(spark, f"{store_dir}/{t}")
            if storage.exists(spark, f"{store_dir}/{t}/{name}/_SUCCESS")]


def is_loaded(spark: SparkSession, store_dir: str, load_id: str) -> bool:
    return storage.has_tag(spark, f"{store_dir}/_loads", load_id)


def _publish(spark: SparkSession, store_dir: str, batches: list[tuple[str, str]], tag: str) -> None:
    storage.commit_version(spark.createDataFrame(batches, LOG_SCHEMA).coalesce(1), f"{store_dir}/_loads", tag)


def write_batch(rows: DataFrame, store_dir: str, table: str, load_id: str) -> None:
    """Write a load's rows of one table, and filters of its unique columns, unseen by readers."""
    spark = rows.sparkSession
    if not storage.versions(spark, f"{store_dir}/_loads"):
        _publish(spark, store_dir, readable_batches(spark, store_dir), "opened")
    path = f"{store_dir}/{table}/batch={load_id}"
    rows.write.mode("overwrite").parquet(path)
    stored = spark.read.schema(SCHEMAS[table]).parquet(path)
    n = stored.count()
    filters = [build_filter(stored.select(c), n).withColumn("column", F.lit(c)) for t, c in UNIQUE if t == table]
    together = filters[0]
    for f in filters[1:]:
        together = together.unionByName(f)
    together.withColumn("load", F.lit(load_id)).write.mode("overwrite").parquet(_filter_path(store_dir, table, load_id))


def _filter_path(store_dir: str, table: str, load_id: str) -> str:
    return f"{store_dir}/{table}/_filters/batch={load_id}"


def finish_load(spark: SparkSession, store_dir: str, load_id: str, tables: list[str]) -> None:
    """Show all batches of a load to readers at once."""
    if not is_loaded(spark, store_dir, load_id):
        _publish(spark, store_dir, readable_batches(spark, store_dir) + [(t, load_id) for t in tables], load_id)


def load_tables(parts: Mapping[str, DataFrame], store_dir: str, load_id: str) -> None:
    """Store the rows of several tables as one load, parents before children.

    A finished load is not repeated; one that broke off is written anew.
    """
    spark = next(iter(parts.values())).sparkSession
    if not is_loaded(spark, store_dir, load_id):
        tables = [t for t in TABLES if t in parts]
        for t in tables:
            write_batch(parts[t], store_dir, t, load_id)
        finish_load(spark, store_dir, load_id, tables)


def read_stored(spark: SparkSession, store_dir: str, table: str) -> DataFrame:
    """A stored table as of the last finished load."""
    return _read(spark, store_dir, table, [b for t, b in readable_batches(spark, store_dir) if t == table])


def _read(spark: SparkSession, store_dir: str, table: str, loads: list[str]) -> DataFrame:
    if not loads:
        return spark.createDataFrame([], SCHEMAS[table])
    return spark.read.schema(SCHEMAS[table]).parquet(*(f"{store_dir}/{table}/batch={b}" for b in loads))


def stored_values(wanted: DataFrame, store_dir: str, table: str, column: str, but: str | None = None, also: str | None = None) -> DataFrame:
    """Which of the `wanted` values a stored unique column holds, each once.

    `wanted` is a frame of one column, whose name is kept. The load `but` is
    left out, and the unfinished load `also` counts. The batches' filters are
    asked first. Stored rows are read only in batches, and in the range of
    values, for which a filter lets a value through.
    """
    spark, name = wanted.sparkSession, wanted.columns[0]
    shared_dir(spark)
    loads = {b for t, b in readable_batches(spark, store_dir) if t == table} - {but}
    if also and storage.exists(spark, f"{store_dir}/{table}/batch={also}/_SUCCESS"):
        loads.add(also)
    if not loads:
        return wanted.where(F.lit(False))
    with_filter = [b for b in sorted(loads) if storage.exists(spark, f"{_filter_path(store_dir, table, b)}/_SUCCESS")]
    possible = wanted.where(F.col(name).isNotNull()).distinct().withColumn("load", F.explode(F.lit(sorted(loads - set(with_filter))).cast("array<string>")))
    if with_filter:
        filters = spark.read.schema(f"{FILTER_SCHEMA}, column string, load string").parquet(*(_filter_path(store_dir, table, b) for b in with_filter))
        possible = possible.unionByName(may_hold(wanted, filters.where(F.col("column") == column).drop("column")))
    possible = possible.checkpoint()
    found = [_read(spark, store_dir, table, [load]).where(F.col(column).between(low, high)).select(F.col(column).alias(name))
             for load, low, high in possible.groupBy("load").agg(F.min(name), F.max(name)).collect()]  # a row per batch
    if not found:
        return wanted.where(F.lit(False))
    stored = found[0]
    for f in found[1:]:
        stored = stored.unionByName(f)
    return stored.join(possible.select(name).distinct(), name, "left_semi").distinct()
