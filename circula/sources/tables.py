"""Reading the lending tables with their declared schemas.

Tables are read with an explicit StructType, never inferred, so a file whose
column types disagree with the declaration fails the job instead of being
silently coerced. Parquet's vectorized reader then prunes columns and pushes
filters down for every downstream query.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from circula.functions.columns import estimated_bytes
from circula.schema import KEYS, SCHEMAS, TABLES
from circula.session import run_concurrently


def table_path(location: str, table: str) -> str:
    """Where a table lives under a location: one Parquet file or folder per table."""
    return f"{location.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read one lending table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(location, table))


# Stored bytes of a table that one task compares by key (about half a million keys), and the most tasks for it.
KEYED_BYTES = 2 * 1024 * 1024
MAX_KEYED_TASKS = 8192


def spread_by_key(df: DataFrame, key: str) -> DataFrame:
    """Divide a large table among tasks by a key that hardly repeats, before its rows are compared by it.

    A task then holds a bounded number of keys, however large the table is, and
    no task first looks for copies in its own part of the input, where there are
    next to none. Small tables and those of unknown size are left as they are.
    """
    size = estimated_bytes(df)
    if not 8 * KEYED_BYTES <= size < 1 << 50:
        return df
    return df.repartition(min(MAX_KEYED_TASKS, size // KEYED_BYTES), key)


def distinct_rows(df: DataFrame, table: str, *columns: str) -> DataFrame:
    """Distinct rows of a lending table, projected to the key and `columns`.

    The tables promise that rows equal in their key are full copies, so the
    distinct rows of the whole table and the distinct (key, columns) rows are
    the same set. Projecting first keeps the deduplicating shuffle narrow:
    only the columns a query needs cross the network.
    """
    key = KEYS[table]
    cols = [key] + [c for c in columns if c != key]
    return spread_by_key(df.select(*cols), key).distinct()


@dataclass(frozen=True)
class Lending:
    """The seven lending tables, as lazily read DataFrames.

    `deduplicated` marks tables already written without repeated rows (see
    `materialize_distinct`); distinct rows are then a plain projection.
    """

    authors: DataFrame
    genres: DataFrame
    publishers: DataFrame
    books: DataFrame
    readers: DataFrame
    loans: DataFrame
    fines: DataFrame
    deduplicated: bool = False

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def distinct(self, name: str, *columns: str) -> DataFrame:
        """Distinct rows of one table, narrowed to its key and `columns`."""
        if self.deduplicated:
            key = KEYS[name]
            return self.table(name).select(key, *[c for c in columns if c != key])
        return distinct_rows(self.table(name), name, *columns)

    def rows(self, name: str) -> DataFrame:
        """Distinct whole rows of one table."""
        return self.table(name) if self.deduplicated else spread_by_key(self.table(name), KEYS[name]).distinct()

    def replace(self, **tables: DataFrame) -> Lending:
        return Lending(**{t: tables.get(t, self.table(t)) for t in TABLES}, deduplicated=self.deduplicated)


def read_lending(spark: SparkSession, location: str, deduplicated: bool = False) -> Lending:
    """Read all seven lending tables from a location."""
    return Lending(**{t: read_table(spark, location, t) for t in TABLES}, deduplicated=deduplicated)


def materialize_distinct(lib: Lending, out_dir: str, tables: tuple[str, ...] = TABLES,
                         unused: tuple[str, ...] = ()) -> Lending:
    """Write the distinct rows of `tables` under `out_dir` once and read them back.

    Jobs that run many reports over the same tables deduplicate once instead
    of once per report; the written tables also cut the lineage, so a lost
    executor never forces the deduplication to run again. Tables not listed
    are deduplicated lazily, so every table of the result is distinct. Columns
    named in `unused` are neither shuffled nor written.
    """
    kept = {t: StructType([f for f in SCHEMAS[t] if f.name not in unused]) for t in tables}
    run_concurrently([partial(_write_rows, lib, t, kept[t].names, table_path(out_dir, t)) for t in tables])
    read = lib.loans.sparkSession.read
    return Lending(
        **{t: read.schema(kept[t]).parquet(table_path(out_dir, t)) if t in tables else lib.rows(t) for t in TABLES},
        deduplicated=True,
    )


def _write_rows(lib: Lending, table: str, columns: list[str], path: str) -> None:
    lib.distinct(table, *columns).write.mode("overwrite").parquet(path)
