"""Jobs that change stored tables: load, append, refresh, merge, dedupe, lay out.

Stored tables live in folders the caller names. Every write is idempotent so
that a job stopped half-way can simply be run again:

* a loaded or appended batch goes to its own folder (`batch=<id>`), which a
  rerun overwrites instead of adding to; a load of several tables is shown to
  readers as a whole (see `circula.sources.loads`);
* an update or merge writes a new version of the table, or of the months it
  changes, tagged with what it applied (see `circula.sources.storage`), and a
  rerun finds the tag.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from circula.functions.columns import days_between, estimated_bytes, full_name, month_of
from circula.operators import integrity
from circula.operators.ids import assign_ids
from circula.operators.rules import assess_fines, loan_status
from circula.schema import AS_OF, FINE_PER_DAY, FOREIGN_KEYS, KEYS, SCHEMAS, TABLES, UNIQUE, column_names
from circula.session import run_concurrently
from circula.sources import loads, storage
from circula.sources.loads import read_stored
from circula.sources.tables import Lending, read_table, table_path

LOAN_ORDER = ("loan_date", "reader_id", "book_id", "due_date", "return_date", "status")


# --- reading with the declared schema --------------------------------------

def verify_schema(spark: SparkSession, location: str, table: str) -> None:
    """Fail unless every stored file carries every declared column with its declared type.

    A missing column or another type would otherwise be read as NULLs or
    coerced; here it stops the job. Types are compared over the footers of all
    files, in parallel. A column that a file lacks reads as NULL in all of its
    rows, so only files with such a column are looked at one by one.
    """
    path = table_path(location, table)
    _verify_columns(spark.read.option("mergeSchema", "true").parquet(path), table)
    columns = column_names(table)
    filled = spark.read.schema(SCHEMAS[table]).parquet(path).groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.array(*(F.count(c) for c in columns)).alias("filled"))
    for row in filled.where(F.array_min("filled") == 0).select("file").toLocalIterator():
        _verify_columns(spark.read.parquet(row.file), table)


def _verify_columns(df: DataFrame, table: str) -> None:
    found = {f.name: f.dataType for f in df.schema.fields}
    for field in SCHEMAS[table].fields:
        if field.name not in found:
            raise ValueError(f"{table}: column {field.name} is missing")
        if found[field.name] != field.dataType:
            raise ValueError(f"{table}.{field.name}: stored {found[field.name].simpleString()}, "
                             f"declared {field.dataType.simpleString()}")


def row_counts(lib: Lending) -> DataFrame:
    """table_name, row_count of the seven tables (repeats counted), in one job."""
    counts = [lib.table(t).groupBy().agg(F.count("*").alias("row_count")).select(
        F.lit(t).alias("table_name"), "row_count") for t in TABLES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def read_lending_tables(spark: SparkSession, location: str) -> DataFrame:
    """Read all seven tables with their declared schemas; table_name, row_count."""
    run_concurrently([partial(verify_schema, spark, location, t) for t in TABLES])
    return row_counts(Lending(**{t: read_table(spark, location, t) for t in TABLES}))


# --- creating the tables ---------------------------------------------------

def create_tables(spark: SparkSession, location: str, database: str | None = None) -> list[str]:
    """Declare the seven lending tables as empty Parquet catalog tables at `location`.

    Each table gets its declared schema and lives in `<location>/<table>.parquet`,
    the layout every job reads. Returns the table names.
    """
    prefix = f"{database}." if database else ""
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    names = []
    for t in TABLES:
        # An empty typed Parquet folder, unless the table already holds data.
        spark.createDataFrame([], SCHEMAS[t]).write.mode("ignore").parquet(table_path(location, t))
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in SCHEMAS[t].fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {prefix}{t} ({cols}) USING parquet "
                  f"LOCATION '{table_path(location, t)}'")
        names.append(prefix + t)
    return names


# --- deduplication ---------------------------------------------------------

def dedupe_lending_tables(lib: Lending, out_dir: str) -> DataFrame:
    """Write each table without rows repeated in full; table_name, rows_in, rows_out."""
    spark = lib.loans.sparkSession

    def dedupe(t: str) -> tuple:
        df = lib.table(t)
        path = f"{out_dir}/{t}"
        df.distinct().write.mode("overwrite").parquet(path)
        return t, df.count(), spark.read.parquet(path).count()

    rows = run_concurrently([partial(dedupe, t) for t in TABLES])
    return spark.createDataFrame(rows, "table_name string, rows_in bigint, rows_out bigint")


# --- physical layout -------------------------------------------------------

# Bytes of stored data per bucket, and the range of bucket counts.
BUCKET_BYTES = 1024**3
MIN_BUCKETS, MAX_BUCKETS = 16, 65_536


def bucket_count(df: DataFrame) -> int:
    """Buckets for a table, from its size: a power of two, so that counts of different tables fit together."""
    wanted = -(-estimated_bytes(df) // BUCKET_BYTES)
    return min(MAX_BUCKETS, max(MIN_BUCKETS, 1 << (wanted - 1).bit_length()))


def write_bucketed(df: DataFrame, name: str, key: str, buckets: int, path: str) -> DataFrame:
    """Store `df` as a catalog table bucketed and sorted by `key`; read it back.

    Later joins and aggregations on `key` between tables bucketed the same
    way read co-located buckets and skip the shuffle. Rows are brought together
    by bucket first, so a bucket has few files; adaptive execution divides a
    bucket with a heavy key among several tasks.
    """
    (df.hint("rebalance", buckets, key).write.mode("overwrite").bucketBy(buckets, key).sortBy(key)
     .option("path", path).saveAsTable(name))
    return df.sparkSession.table(name)


def bucket_lending_tables(lib: Lending, out_dir: str, buckets: int | None = None) -> DataFrame:
    """Loans by reader_id, a loans copy by book_id and books by genre_id.

    Returns the reader_id copy as read back. The bucket count follows from
    each table's size unless it is given.
    """
    copies = [
        (lib.loans, "loans_by_reader", "reader_id"),
        (lib.loans, "loans_by_book", "book_id"),
        (lib.books, "books_by_genre", "genre_id"),
    ]
    by_reader, _, _ = run_concurrently([
        partial(write_bucketed, df, name, key, buckets or bucket_count(df), f"{out_dir}/{name}") for df, name, key in copies
    ])
    return by_reader.select(*column_names("loans"))


def loans_by_reader_join_check(lib: Lending, out_dir: str, buckets: int | None = None) -> DataFrame:
    """Loans per reader from the copy laid out by reader_id, beside those from `loans` itself.

    The copy is grouped and joined in its buckets; the readers are brought to
    them. Equal counts in every row show that the copy is complete.
    """
    buckets = buckets or bucket_count(lib.loans)
    copy = write_bucketed(lib.loans, "loans_by_reader_check", "reader_id", buckets, f"{out_dir}/loans_by_reader")
    readers = lib.readers.select("reader_id", full_name().alias("reader_name")).repartition(buckets, "reader_id").distinct()
    counts = lambda loans, name: loans.groupBy("reader_id").agg(F.count("*").alias(name))
    joined = readers.join(counts(copy, "copy_loans").hint("merge"), "reader_id", "left").join(
        counts(lib.loans, "table_loans"), "reader_id", "left")
    return joined.where("copy_loans is not null or table_loans is not null").select(
        "reader_id", "reader_name", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("copy_loans", "table_loans")))


# --- validated load --------------------------------------------------------

def load_lending_tables(batch: Lending, store_dir: str, batch_id: str | None = None) -> DataFrame:
    """Append all seven tables only if, with the stored rows, none breaks an integrity rule.

    Keys must be new and references may point to stored rows. Everything is
    checked before anything is written; an empty fines batch is skipped.
    Readers see the load whole or not at all (see `circula.sources.loads`), and
    a load that is in is not repeated. Without a `batch_id`, the load is named
    after its rows: the same rows are one load, others another.
    Returns table_name, rows_read, violations, written.
    """
    spark = batch.loans.sparkSession
    batch_id = batch_id or rows_name(*(batch.table(t) for t in TABLES))
    report = _batch_report(batch, store_dir, batch_id)
    per_table = {r["table_name"]: r["violations"] for r in integrity.violations_per_table(report).collect()}
    counts = {r["table_name"]: r["row_count"] for r in row_counts(batch).collect()}
    loaded = [t for t in TABLES if not (t == "fines" and counts[t] == 0)] if not any(per_table.values()) else []
    if loaded:
        loads.load_tables({t: batch.table(t) for t in loaded}, store_dir, batch_id)
    rows = [(t, counts[t], int(per_table.get(t, 0)), t in loaded) for t in TABLES]
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, violations bigint, written boolean")


def rows_name(*tables: DataFrame) -> str:
    """A name that follows from the rows of the tables, in whatever order they come."""
    marks = [df.agg(F.lit(i).alias("i"), F.count("*").alias("n"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).alias("mark"))
             for i, df in enumerate(tables)]
    found = sorted(tuple(map(str, row)) for row in reduce(DataFrame.unionByName, marks).collect())
    return f"rows-{hashlib.sha256(repr(found).encode()).hexdigest()[:24]}"


def _batch_report(batch: Lending, store_dir: str, batch_id: str) -> DataFrame:
    """What a batch breaks together with the stored rows, which are looked up by the keys it names.

    The stored rows passed the same rules, so a fault always involves the batch.
    """
    wanted = [(batch.table(t).select(c), t, c) for t, c in UNIQUE]
    wanted += [(batch.table(child).select(F.col(fk).alias(pk)), parent, pk) for child, fk, parent, pk in FOREIGN_KEYS]
    known = run_concurrently([partial(loads.stored_values, values, store_dir, t, c, but=batch_id) for values, t, c in wanted])
    unique = [integrity.check_unique(values.unionByName(stored), t, c) for (values, t, c), stored in zip(wanted, known[:len(UNIQUE)])]
    references = [integrity.check_foreign_key(batch.table(child), fk, batch.table(parent).select(pk).unionByName(stored), pk, child)
                  for (child, fk, parent, pk), stored in zip(FOREIGN_KEYS, known[len(UNIQUE):])]
    return reduce(DataFrame.unionByName, [integrity.check_row_rules(batch), *unique, *references])


def _other_batches(spark: SparkSession, root: str, table: str, *but: str) -> DataFrame:
    """Stored rows of all batches but those named. Batch names are text: 1 and 01 differ."""
    if not storage.list_dirs(spark, root):
        return spark.createDataFrame([], SCHEMAS[table])
    stored = StructType([*SCHEMAS[table].fields, StructField("batch", StringType())])
    return spark.read.schema(stored).parquet(root).where(~F.col("batch").isin(*but)).drop("batch")


# --- loading what is right of a further batch -------------------------------

def load_further_batch(batch: Mapping[str, DataFrame], store_dir: str, refused_dir: str, batch_id: str) -> DataFrame:
    """Append the rows of a batch that fit the stored tables; keep the others apart.

    `batch` maps table names to distinct rows. A row is accepted if its id is
    new, it breaks no rule of its own and what it refers to is stored, by this
    batch or before. Refused rows go to `refused_dir` with the rules they
    break. Readers see all accepted rows at once. A table's part that is stored
    completely is left as it is on a rerun. Returns table_name, row_key, accepted.
    """
    results, tables = [], [t for t in TABLES if t in batch]
    for t in tables:
        spark, key = batch[t].sparkSession, KEYS[t]
        stored, refused = f"{store_dir}/{t}/batch={batch_id}", f"{refused_dir}/{t}/batch={batch_id}"
        if not storage.exists(spark, f"{stored}/_SUCCESS"):
            tagged = _tag_further(batch[t], t, store_dir, batch_id).checkpoint()
            tagged.where(F.size("broken") > 0).write.mode("overwrite").parquet(refused)
            loads.write_batch(tagged.where(F.size("broken") == 0).drop("broken"), store_dir, t, batch_id)
        for path, accepted in ((stored, True), (refused, False)):
            rows = spark.read.schema(SCHEMAS[t]).parquet(path)
            results.append(rows.select(F.lit(t).alias("table_name"), F.col(key).alias("row_key"), F.lit(accepted).alias("accepted")))
    loads.finish_load(spark, store_dir, batch_id, tables)
    return reduce(DataFrame.unionByName, results)


def _tag_further(rows: DataFrame, table: str, store_dir: str, batch_id: str) -> DataFrame:
    """Adds `broken`: the rules each row breaks, as 'rule:column'."""
    broken = [F.when(violation, F.lit(f"{rule}:{c}")) for rule, c, violation in integrity.row_rules(table)]
    key, columns = KEYS[table], rows.columns
    taken = loads.stored_values(rows.select(key), store_dir, table, key, but=batch_id)
    rows_with = rows.join(taken.withColumn("_taken", F.lit(True)), key, "left")
    broken.append(F.when(F.col("_taken"), F.lit(f"unique:{key}")))
    for child, fk, parent, pk in FOREIGN_KEYS:
        if child == table:
            found = loads.stored_values(rows.select(fk), store_dir, parent, pk, also=batch_id)
            rows_with = rows_with.join(found.withColumn(f"_found_{fk}", F.lit(True)), fk, "left")
            broken.append(F.when(F.col(fk).isNotNull() & F.col(f"_found_{fk}").isNull(), F.lit(f"foreign_key:{fk}")))
    return rows_with.select(*columns, F.array_compact(F.array(*broken)).alias("broken"))


# --- appending a batch of new loans ----------------------------------------

def append_loan_batch(stored_dir: str, batch: DataFrame, batch_id: str,
                      order: Sequence[str] = LOAN_ORDER) -> DataFrame:
    """Append loans without ids to the stored loans, with ids after the largest stored id.

    `stored_dir` holds one folder per appended batch (`batch=<id>`). A batch
    that is stored completely keeps its rows and ids on a rerun; one that was
    stopped half-way is written anew, with ids after the largest of all other
    batches. Returns the appended rows as stored.
    """
    spark = batch.sparkSession
    path = f"{stored_dir}/batch={batch_id}"
    if not storage.exists(spark, f"{path}/_SUCCESS"):
        top = _other_batches(spark, stored_dir, "loans", batch_id).agg(F.max("loan_id")).first()[0]
        new = assign_ids(batch, "loan_id", list(order), start=(top or 0) + 1).select(*column_names("loans"))
        new.write.mode("overwrite").parquet(path)
    return spark.read.schema(SCHEMAS["loans"]).parquet(path)


# --- appending assessed fines ----------------------------------------------

def append_assessed_fines(existing: DataFrame, assessed: DataFrame, fines_dir: str, batch_id: str) -> DataFrame:
    """Append assessed fines to the fines table with new ids; returns the appended rows.

    `fines_dir` holds one folder per batch; `existing`, the fines so far, is
    stored there first if it is not in yet. New ids follow the largest stored
    one in loan_id order, and the new fines are unpaid, the declared default. A
    batch that is stored completely keeps its rows and ids on a rerun.
    """
    spark = assessed.sparkSession
    path, base = f"{fines_dir}/batch={batch_id}", f"{fines_dir}/batch=existing"
    if not storage.exists(spark, f"{base}/_SUCCESS"):
        existing.select(*column_names("fines")).write.mode("overwrite").parquet(base)
    if not storage.exists(spark, f"{path}/_SUCCESS"):
        top = _other_batches(spark, fines_dir, "fines", batch_id).agg(F.max("fine_id")).first()[0]
        new = assign_ids(assessed, "fine_id", ["loan_id"], start=(top or 0) + 1)
        new.select("fine_id", "loan_id", F.col("amount").cast("decimal(10,2)").alias("amount"),
                   "issued_date", F.lit(False).alias("paid")).write.mode("overwrite").parquet(path)
    return spark.read.schema(SCHEMAS["fines"]).parquet(path)


def not_fined_before(assessed: DataFrame, fines_dir: str, batch_id: str) -> DataFrame:
    """Assessed fines of loans that no other assessed batch in `fines_dir` has fined."""
    earlier = _other_batches(assessed.sparkSession, fines_dir, "fines", "existing", batch_id)
    return assessed.join(earlier.select("loan_id"), "loan_id", "left_anti")


# --- updating stored loans ---------------------------------------------------

def current_loans(spark: SparkSession, table_root: str) -> DataFrame:
    """The stored loans, each month in its newest version."""
    paths = storage.current_partitions(spark, table_root).values()
    return spark.read.schema(SCHEMAS["loans"]).parquet(*paths) if paths else spark.createDataFrame([], SCHEMAS["loans"])


def store_loans(loans: DataFrame, table_root: str, tag: str) -> None:
    """Store loans by month of the loan date; months that `loans` lacks stay as they are."""
    storage.commit_version(loans.withColumn("loan_month", month_of("loan_date")), table_root, tag, "loan_month")


def _of_months_with(loans: DataFrame, changed: DataFrame) -> DataFrame:
    """All loans of the months in which `changed` has a loan; there is one value per calendar month."""
    months = [r.m for r in changed.select(month_of("loan_date").alias("m")).distinct().collect()]
    month = F.coalesce(month_of("loan_date"), F.lit(""))
    return loans.where(month.isin([m or "" for m in months]))


def refresh_loan_status(spark: SparkSession, table_root: str, as_of: dt.date = AS_OF,
                        seed: str | None = None) -> DataFrame:
    """Recompute each loan's status as of a day and store the updated loans.

    Updates the loans table at `table_root`; while it is empty, the distinct
    rows of `seed`, a Parquet path, fill it. Only months with a changed status
    are written. Returns loan_id, old_status, new_status for the rows whose
    status text changed. A rerun with the same day finds nothing to change.
    """
    first = not storage.current_partitions(spark, table_root)
    loans = spark.read.schema(SCHEMAS["loans"]).parquet(seed).distinct() if first and seed else current_loans(spark, table_root)
    changed = loans.withColumn("new_status", loan_status(as_of)).where(~F.col("status").eqNullSafe(F.col("new_status")))
    rewritten = loans if first else _of_months_with(loans, changed)
    if first or not rewritten.isEmpty():
        store_loans(rewritten.withColumn("status", loan_status(as_of)), table_root, f"status-{as_of.isoformat()}")
    return changed.select("loan_id", F.col("status").alias("old_status"), "new_status")


def record_returns(returns: DataFrame, loans_root: str, fines_dir: str, batch_id: str, rate: str = FINE_PER_DAY) -> DataFrame:
    """Close the stored loans of a batch of returns and fine the late ones.

    `returns` has loan_id and return_date; the first of several returns of a
    loan counts. Returns of unknown loans and of loans that are back already are
    left out, so a return that comes in two batches is fined once. Which returns
    a batch closes is written down first, then loans are updated month by month
    and fines appended with new ids. Each step is done once per batch id, so a
    rerun after a stop does what is missing.
    Returns loan_id, return_date, days_late, fine_amount.
    """
    spark = returns.sparkSession
    taken = f"{loans_root}/_returns/batch={batch_id}"
    if not storage.exists(spark, f"{taken}/_SUCCESS"):
        out = current_loans(spark, loans_root).where("return_date is null").select("loan_id")
        first = returns.groupBy("loan_id").agg(F.min("return_date").alias("_back")).where("_back is not null")
        first.join(out, "loan_id", "left_semi").write.mode("overwrite").parquet(taken)
    back = spark.read.schema("loan_id long, _back date").parquet(taken)
    if not storage.has_tag(spark, loans_root, batch_id):
        loans = current_loans(spark, loans_root)
        months = _of_months_with(loans, loans.join(back, "loan_id", "left_semi"))
        store_loans(months.join(back, "loan_id", "left").select(
            "loan_id", "book_id", "reader_id", "loan_date", "due_date", F.coalesce("_back", "return_date").alias("return_date"),
            F.when(F.col("_back").isNotNull(), F.lit("returned")).otherwise(F.col("status")).alias("status")), loans_root, batch_id)
    closed = current_loans(spark, loans_root).join(back, "loan_id", "left_semi")
    append_assessed_fines(spark.createDataFrame([], SCHEMAS["fines"]), assess_fines(closed, rate), fines_dir, batch_id)
    late = F.greatest(days_between("return_date", "due_date"), F.lit(0))  # skips the NULL of an unknown due date
    return closed.select("loan_id", "return_date", late.alias("days_late"),
                         (F.lit(rate).cast("decimal(10,2)") * late).cast("decimal(18,2)").alias("fine_amount"))


# --- merging monthly counts ------------------------------------------------

MONTHLY_SCHEMA = "loan_month string, loans_count bigint"


def upsert_monthly_loans(batch_loans: DataFrame, table_root: str, batch_id: str) -> DataFrame:
    """Merge a batch of loans into the stored monthly counts; returns the stored table.

    Existing months gain the batch's counts and new months are inserted, in a
    new version tagged with the batch id. A rerun of a batch that is already
    in changes nothing.
    """
    spark = batch_loans.sparkSession
    if not storage.has_tag(spark, table_root, batch_id):
        stored = storage.read_current(spark, table_root, MONTHLY_SCHEMA)
        delta = monthly_counts(batch_loans)
        merged = (
            stored.unionByName(delta)
            .groupBy("loan_month")
            .agg(F.sum("loans_count").cast("long").alias("loans_count"))
        )
        storage.commit_version(merged, table_root, batch_id)
    return storage.read_current(spark, table_root, MONTHLY_SCHEMA).orderBy("loan_month")


def monthly_counts(loans: DataFrame) -> DataFrame:
    """loan_month, loans_count over distinct loans rows (as in monthly_loans)."""
    return (
        loans.select("loan_id", "loan_date").distinct()
        .groupBy(month_of("loan_date").alias("loan_month"))
        .agg(F.count("*").alias("loans_count"))
    )


# --- the same results as DuckDB SQL, over views named after the tables -----

READ_LENDING_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS row_count FROM {t}" for t in TABLES
)

DEDUPE_LENDING_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t})::BIGINT AS rows_in, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))::BIGINT AS rows_out"
    for t in TABLES
)

STORED_LOANS_SQL = "SELECT * FROM loans"

LOANS_BY_READER_JOIN_CHECK_SQL = """
WITH n AS (SELECT reader_id, count(*)::BIGINT AS n FROM loans GROUP BY 1)
SELECT reader_id, reader_name, n AS copy_loans, n AS table_loans
FROM (SELECT DISTINCT reader_id, first_name || ' ' || last_name AS reader_name FROM readers) JOIN n USING (reader_id)
"""

REFRESH_LOAN_STATUS_SQL = """
WITH l AS (SELECT DISTINCT * FROM loans),
n AS (SELECT loan_id, status AS old_status,
             CASE WHEN return_date IS NOT NULL THEN 'returned'
                  WHEN due_date < DATE '2026-08-05' THEN 'overdue' ELSE 'active' END AS new_status FROM l)
SELECT * FROM n WHERE old_status IS DISTINCT FROM new_status
"""

LOAD_LENDING_TABLES_SQL = (
    "WITH r AS (" + integrity.INTEGRITY_REPORT_SQL + "),\n"
    "v AS (SELECT table_name, sum(violations)::BIGINT AS violations FROM r GROUP BY 1),\n"
    "c AS (" + READ_LENDING_TABLES_SQL + ")\n"
    "SELECT c.table_name, c.row_count AS rows_read, v.violations,\n"
    "       ((SELECT sum(violations) FROM v) = 0 AND NOT (c.table_name = 'fines' AND c.row_count = 0)) AS written\n"
    "FROM c JOIN v ON c.table_name = v.table_name"
)
