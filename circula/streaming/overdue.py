"""Marking loans overdue while loans and returns arrive as two streams.

Both streams are stored as they arrive, each row once. Then the days that have
come since the last run are worked off: a loan due on one of them and not returned
by then is marked, without a further event of that loan. Days pass by the dates in
both streams. A row that has a day but no loan_id says that this day has come, so a
quiet day passes too; send one to both streams each day.

A loan belongs to one day only, so a run looks at the loans of the new days and keeps
no state of others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circula.sources import storage
from circula.streaming.lending import _run

LOAN_EVENTS = "loan_id bigint, reader_id bigint, loan_date date, due_date date"
RETURN_EVENTS = "loan_id bigint, return_date date"
MARKS = "loan_id bigint, reader_id bigint, overdue_on date"


def overdue_marks(loans: DataFrame, returns: DataFrame, since: dt.date | None, today: dt.date) -> DataFrame:
    """loan_id, reader_id and overdue_on of the loans that ran out from `since` to the day before `today` without a return.

    A loan runs out on its due date, or on its loan date if that is later. All
    copies of a loan run out on the same day, so they are marked once.
    """
    runs_out = F.greatest("loan_date", "due_date")
    due = loans.where(F.col("loan_id").isNotNull() & F.col("due_date").isNotNull() & (runs_out < F.lit(today)))
    if since:
        due = due.where(runs_out >= F.lit(since))
    back = returns.where(F.col("return_date") < F.lit(today)).select(F.col("loan_id").alias("returned_id"), "return_date")
    in_time = (F.col("loan_id") == F.col("returned_id")) & (F.col("return_date") <= F.col("due_date"))
    return (due.select("loan_id", "reader_id", "due_date").distinct().join(back, in_time, "left_anti")
            .select("loan_id", "reader_id", F.date_add("due_date", 1).alias("overdue_on")))


def _marked(spark: SparkSession, root: str) -> DataFrame:
    paths = [storage.version_path(root, *v) for v in storage.versions(spark, root)]
    return spark.read.schema(MARKS).parquet(*paths) if paths else spark.createDataFrame([], MARKS)


def run_overdue_loans(loans: DataFrame, returns: DataFrame, out_dir: str) -> DataFrame:
    """Work off what has arrived; returns all marked loans: loan_id, reader_id, overdue_on, cleared_on.

    `cleared_on` is the day of the return, NULL while there is none. Called again
    with the same `out_dir`, after a stop too, it goes on from there and marks no loan twice.
    """
    spark, root = loans.sparkSession, f"{out_dir}/marked"
    for name, stream in (("loans", loans), ("returns", returns)):
        _run(stream.writeStream.outputMode("append").format("parquet").option("path", f"{out_dir}/arrived/{name}")
             .option("checkpointLocation", f"{out_dir}/checkpoints/arrived_{name}"))
    lent = spark.read.schema(LOAN_EVENTS).parquet(f"{out_dir}/arrived/loans")
    back = spark.read.schema(RETURN_EVENTS).parquet(f"{out_dir}/arrived/returns")
    days = [lent.agg(F.max("loan_date")).first()[0], back.agg(F.max("return_date")).first()[0]]
    done = storage.versions(spark, root)
    since = dt.date.fromisoformat(done[-1][1]) if done else None  # each set of marks is named after its day
    if all(days) and (since is None or min(days) > since):
        storage.commit_version(overdue_marks(lent, back, since, min(days)), root, min(days).isoformat())
    cleared = back.where("loan_id IS NOT NULL").groupBy("loan_id").agg(F.min("return_date").alias("cleared_on"))
    return _marked(spark, root).join(cleared, "loan_id", "left").select("loan_id", "reader_id", "overdue_on", "cleared_on")
