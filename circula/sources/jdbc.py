"""Reading from and writing to SQL databases over JDBC.

A table is read in parallel: one small aggregate query fetches the key range
and row count, then Spark issues one range query per partition. Spark's JDBC
source makes the first and last ranges open-ended (the first also takes NULL
keys), so no row is lost or read twice, and only the chosen columns are
selected in the database.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Rows per JDBC partition the reader aims for.
ROWS_PER_PARTITION = 1_000_000


def key_range(spark: SparkSession, url: str, table: str, key: str, properties: dict) -> tuple:
    """(lowest key, highest key, row count) of a database table, in one query."""
    probe = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi, COUNT(*) AS n FROM {table}) key_range"
    row = spark.read.jdbc(url, probe, properties=properties).first()
    return row["lo"], row["hi"], int(row["n"])


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    columns: Sequence[str] | None = None,
    key: str = "loan_id",
    partitions: int | None = None,
    properties: dict | None = None,
) -> DataFrame:
    """Read a database table, or chosen columns of it, in parallel ranges of `key`."""
    props = {"fetchsize": "10000", **(properties or {})}
    lo, hi, n = key_range(spark, url, table, key, props)
    if n == 0 or lo is None:
        df = spark.read.jdbc(url, table, properties=props)
    else:
        parts = partitions or max(1, -(-n // ROWS_PER_PARTITION))
        df = spark.read.jdbc(
            url, table, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
            numPartitions=parts, properties=props,
        )
    return df.select(*columns) if columns else df


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
               batch_size: int = 10_000) -> None:
    """Append rows to a database table with batched inserts from every partition."""
    props = {"batchsize": str(batch_size), **(properties or {})}
    df.write.mode("append").jdbc(url, table, properties=props)
