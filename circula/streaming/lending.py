"""Structured Streaming versions of the lending jobs.

Loans and fines arrive as Parquet files in any order and in any batch sizes.
Each job keeps exact results however far apart copies of a row arrive:

* Repeated rows are dropped with streaming deduplication on the table key
  (rows equal in their key are full copies, so the key identifies the row).
  The state holds one key per distinct row; with the RocksDB state store it
  lives on executor disks, partitioned by key, and is checkpointed to the
  shared folder, so it scales out with the cluster instead of with memory.
  The dashboard's cards keep the rows in files instead and need no state store.
* No watermark drops late rows: a loan keyed weeks after its loan date still
  counts in its own month.
* Restarts are exactly-once. File sinks commit through their own log; sinks
  written with foreachBatch overwrite one folder per epoch, so a replayed
  epoch replaces its own output instead of adding to it.

Each `run_*` function starts the query with an available-now trigger, waits
until every available file is processed, and returns the sink's current
contents as a batch DataFrame.
"""

from __future__ import annotations

import posixpath
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from circula.functions.columns import days_between, is_returned, month_of, zero_money
from circula.schema import FINE_PER_DAY, SCHEMAS
from circula.sources import storage


# What the deduplicating stream leaves in its sink, in DuckDB SQL.
DISTINCT_LOANS_SQL = "SELECT DISTINCT * FROM loans"


# Files per micro-batch: a backlog (the first run over a large table) is
# worked off in bounded batches instead of one huge one.
FILES_PER_TRIGGER = 1000


def stream_table(spark: SparkSession, path: str, table: str,
                 files_per_trigger: int | None = FILES_PER_TRIGGER) -> DataFrame:
    """Read a table's Parquet files as a stream with the declared schema.

    `path` is a folder of Parquet files, or one Parquet file (streamed by
    watching its folder for that file name).
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    fs, jpath = storage._fs(spark, path)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        return reader.option("pathGlobFilter", posixpath.basename(path)).parquet(posixpath.dirname(path))
    return reader.parquet(path)


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _epoch_writer(sink: str):
    """foreachBatch body: overwrite this epoch's folder (idempotent on replay)."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/epoch={epoch_id:012d}")

    return write


def _latest_per_key(spark: SparkSession, sink: str, key: str, schema: str) -> DataFrame:
    """For each key, the row of the newest epoch that emitted it (update-mode sinks).

    The window is partitioned by the key, so each key's epochs meet in one
    task, never the whole sink.
    """
    empty = spark.createDataFrame([], schema)
    if not storage.exists(spark, sink):
        return empty
    rows = spark.read.parquet(sink)
    newest = F.max("epoch").over(Window.partitionBy(key))
    return rows.withColumn("_newest", newest).where(F.col("epoch") == F.col("_newest")).select(*empty.columns)


def _newest_epoch(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """The newest epoch's output of a complete-mode sink: the whole current answer."""
    empty = spark.createDataFrame([], schema)
    epochs = [d for d in storage.list_dirs(spark, sink) if d.startswith("epoch=")]
    if not epochs:
        return empty
    newest = spark.read.parquet(f"{sink}/{max(epochs)}")
    return newest.select(*[F.col(f.name).cast(f.dataType) for f in empty.schema.fields])


# --- monthly loans ---------------------------------------------------------

def monthly_loans_stream(loans: DataFrame) -> DataFrame:
    """Running loan counts per month over distinct loans (update mode)."""
    return (
        loans.select("loan_id", "loan_date")
        .dropDuplicates(["loan_id"])
        .groupBy(month_of("loan_date").alias("loan_month"))
        .agg(F.count("*").alias("loans_count"))
    )


def run_monthly_loans(loans: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Keep monthly counts current in `sink`; returns loan_month, loans_count."""
    writer = (
        monthly_loans_stream(loans).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint).foreachBatch(_epoch_writer(sink))
    )
    _run(writer)
    return _latest_per_key(loans.sparkSession, sink, "loan_month", "loan_month string, loans_count bigint") \
        .orderBy("loan_month")


# --- assessing fines -------------------------------------------------------

def assessed_fines_stream(loans: DataFrame, rate: str = FINE_PER_DAY) -> DataFrame:
    """One fine per late returned loan, each loan assessed once however often it arrives."""
    days_late = days_between("return_date", "due_date")
    return (
        loans.where(is_returned() & F.col("return_date").isNotNull() & F.col("due_date").isNotNull())
        .where(days_late > 0)
        .select("loan_id", "return_date", "due_date")
        .dropDuplicates(["loan_id"])
        .select(
            "loan_id",
            (F.lit(Decimal(rate)).cast("decimal(10,2)") * days_late).cast("decimal(18,2)").alias("amount"),
            F.col("return_date").alias("issued_date"),
        )
    )


def run_assess_fines(loans: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Append assessed fines to a Parquet sink exactly once; returns the sink's rows."""
    writer = (
        assessed_fines_stream(loans).writeStream.outputMode("append").format("parquet")
        .option("path", sink).option("checkpointLocation", checkpoint)
    )
    _run(writer)
    return loans.sparkSession.read.schema("loan_id bigint, amount decimal(18,2), issued_date date").parquet(sink)


# --- deduplicating loans ---------------------------------------------------

def run_dedupe_loans(loans: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Write each distinct loans row once to a Parquet sink; returns the sink's rows."""
    writer = (
        loans.dropDuplicates(["loan_id"]).writeStream.outputMode("append").format("parquet")
        .option("path", sink).option("checkpointLocation", checkpoint)
    )
    _run(writer)
    return loans.sparkSession.read.schema(SCHEMAS["loans"]).parquet(sink)


# --- dashboard cards -------------------------------------------------------

def _store_first_arrivals(batch: DataFrame, rows_dir: str, epoch_id: int, key: list[str]) -> DataFrame:
    """Store the rows of a batch whose key no earlier epoch has brought; returns all rows stored so far.

    The keys that have come lie in files and are joined, so no task has to hold
    them in memory. An epoch has a folder of its own, which a replay overwrites.
    """
    spark, own = batch.sparkSession, f"epoch={epoch_id:012d}"
    earlier = [f"{rows_dir}/{d}" for d in storage.list_dirs(spark, rows_dir) if d.startswith("epoch=") and d < own]
    new, read = batch.dropDuplicates(key), spark.read.schema(batch.schema)
    if earlier:
        seen = read.parquet(*earlier).select(*(F.col(c).alias(f"_seen_{c}") for c in key))
        new = new.join(seen, [F.col(c).eqNullSafe(F.col(f"_seen_{c}")) for c in key], "left_anti")
    new.write.mode("overwrite").parquet(f"{rows_dir}/{own}")
    return read.parquet(*earlier, f"{rows_dir}/{own}")


def dashboard_events(loans: DataFrame, fines: DataFrame) -> DataFrame:
    """Both streams as one: is_fine, id, and the amount of an unpaid fine."""
    return loans.select(F.lit(False).alias("is_fine"), F.col("loan_id").alias("id"), F.lit(None).cast("decimal(10,2)").alias("unpaid")).unionByName(
        fines.select(F.lit(True).alias("is_fine"), F.col("fine_id").alias("id"), F.when(F.col("paid") == F.lit(False), F.col("amount")).alias("unpaid")))


def run_dashboard_kpis(loans: DataFrame, fines: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Keep both cards current in `sink`; returns total_loans, unpaid_amount.

    The distinct rows that have arrived are kept beside it, in `<sink>_rows`.
    """
    write = _epoch_writer(sink)

    def update(batch: DataFrame, epoch_id: int) -> None:
        rows = _store_first_arrivals(batch, f"{sink}_rows", epoch_id, ["is_fine", "id"])
        write(rows.agg(F.count_if(~F.col("is_fine")).alias("total_loans"), F.sum("unpaid").alias("unpaid_amount")), epoch_id)

    writer = dashboard_events(loans, fines).writeStream.option("checkpointLocation", checkpoint).foreachBatch(update)
    _run(writer)
    latest = _newest_epoch(loans.sparkSession, sink, "total_loans bigint, unpaid_amount decimal(38,2)")
    return latest.groupBy().agg(
        F.coalesce(F.max("total_loans"), F.lit(0)).cast("long").alias("total_loans"),
        F.coalesce(F.max("unpaid_amount"), zero_money()).cast("decimal(18,2)").alias("unpaid_amount"),
    )
