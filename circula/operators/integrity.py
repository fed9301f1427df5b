"""Integrity rules of the lending schema, as DataFrame checks.

Spark's catalog enforces no primary key, foreign key or CHECK constraint, so
the rules the schema declares are evaluated as jobs. Every check returns rows
of (table_name, rule, column_name, violations), zero counts included, so that
a clean table shows explicit zeros.

Cost: row-local rules (NULLs, lengths, status values, amounts) are one
aggregate per table with one counter per column. Key rules aggregate the key
column and never join raw child rows: a foreign key is checked by counting
child rows per referenced value first and grouping those per-value counts with
the parent keys. Keys of large tables are divided among tasks that each hold a
bounded number of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from circula.schema import (
    AMOUNT_LIMIT,
    FOREIGN_KEYS,
    KEYS,
    LOAN_STATUSES,
    MAX_LENGTH,
    REQUIRED,
    TABLES,
    UNIQUE,
    column_names,
)
from circula.session import shared_dir
from circula.sources.tables import Lending, spread_by_key

# Faulty values that are broadcast at most, about 10 MB.
BROADCAST_VALUES = 200_000
# References that few rows share: a loan has few fines. Counting them before they are divided among tasks saves nothing.
HARDLY_REPEATED = ("loan_id",)

REPORT_COLUMNS = ("table_name", "rule", "column_name", "violations")


def _rows(table: str, rule: str, counts: DataFrame, columns: list[str]) -> DataFrame:
    """Turn a one-row frame of per-column counters into report rows."""
    return counts.unpivot([], columns, "column_name", "violations").select(
        F.lit(table).alias("table_name"),
        F.lit(rule).alias("rule"),
        "column_name",
        F.col("violations").cast("long").alias("violations"),
    )


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def not_null_violation(c: str) -> Column:
    return F.col(c).isNull()


def length_violation(c: str, limit: int) -> Column:
    """Longer than the declared length in characters (code points)."""
    return F.col(c).isNotNull() & (F.length(c) > limit)


def status_violation(c: str = "status") -> Column:
    return F.col(c).isNotNull() & ~F.col(c).isin(*LOAN_STATUSES)


def amount_violation(c: str = "amount") -> Column:
    """Does not fit DECIMAL(8,2): absolute value of a million or more."""
    return F.col(c).isNotNull() & (F.abs(F.col(c)) >= F.lit(AMOUNT_LIMIT))


def check_not_null(lib: Lending) -> DataFrame:
    """NULL counts of every required column, 28 rows."""
    frames = []
    for t in TABLES:
        cols = list(REQUIRED[t])
        counts = lib.table(t).agg(*[F.count_if(not_null_violation(c)).alias(c) for c in cols])
        frames.append(_rows(t, "not_null", counts, cols))
    return _union(frames)


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """column, n: non-NULL values that occur in two or more stored rows."""
    values = spread_by_key(df.where(F.col(column).isNotNull()).select(column), column)
    return values.groupBy(column).agg(F.count("*").alias("n")).where(F.col("n") >= 2)


def check_unique(df: DataFrame, table: str, column: str) -> DataFrame:
    """Distinct non-NULL values of `column` that occur in two or more stored rows."""
    return repeated_values(df, column).agg(F.count("*").alias(column)).transform(
        lambda counts: _rows(table, "unique", counts, [column])
    )


def check_unique_keys(lib: Lending) -> DataFrame:
    """Repeated values of the seven primary keys and of the genre name, 8 rows."""
    return _union([check_unique(lib.table(t), t, c) for t, c in UNIQUE])


def orphan_values(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """fk, n: referenced values with no parent row, with the child rows holding them."""
    references = child.where(F.col(fk).isNotNull())
    if fk in HARDLY_REPEATED:
        per_value = references.select(fk, F.lit(1).cast("long").alias("n"))
    else:
        per_value = references.groupBy(fk).agg(F.count("*").alias("n"))
    keys = parent.select(F.col(pk).alias(fk), F.lit(None).cast("long").alias("n"))
    # Rows of references have a count, those of parents none.
    return (spread_by_key(per_value.unionByName(keys), fk).groupBy(fk)
            .agg(F.sum("n").alias("n"), F.count_if(F.col("n").isNull()).alias("parents"))
            .where("parents = 0").select(fk, "n"))


def check_foreign_key(child: DataFrame, fk: str, parent: DataFrame, pk: str, table: str) -> DataFrame:
    """Rows of the child table `table` whose reference finds no parent."""
    counts = orphan_values(child, fk, parent, pk).agg(F.coalesce(F.sum("n"), F.lit(0)).alias(fk))
    return _rows(table, "foreign_key", counts, [fk])


def check_foreign_keys(lib: Lending) -> DataFrame:
    """Child rows whose reference finds no parent, on the six foreign keys."""
    return _union([check_foreign_key(lib.table(child), fk, lib.table(parent), pk, child) for child, fk, parent, pk in FOREIGN_KEYS])


def check_status_domain(loans: DataFrame) -> DataFrame:
    """Loans whose non-NULL status is not exactly one of the three values."""
    counts = loans.agg(F.count_if(status_violation()).alias("status"))
    return _rows("loans", "status_domain", counts, ["status"])


def check_type_bounds(lib: Lending) -> DataFrame:
    """Over-long text values (13 columns) and fine amounts outside DECIMAL(8,2)."""
    frames = []
    for t in TABLES:
        limits = [(c, n) for tt, c, n in MAX_LENGTH if tt == t]
        if limits:
            counts = lib.table(t).agg(*[F.count_if(length_violation(c, n)).alias(c) for c, n in limits])
            frames.append(_rows(t, "max_length", counts, [c for c, _ in limits]))
    amounts = lib.fines.agg(F.count_if(amount_violation()).alias("amount"))
    frames.append(_rows("fines", "decimal_8_2", amounts, ["amount"]))
    return _union(frames)


def row_rules(table: str) -> list[tuple[str, str, Column]]:
    """(rule, column, violation) for every rule a single row can break."""
    rules = [("not_null", c, not_null_violation(c)) for c in REQUIRED[table]]
    if table == "loans":
        rules.append(("status_domain", "status", status_violation()))
    rules += [("max_length", c, length_violation(c, n)) for t, c, n in MAX_LENGTH if t == table]
    if table == "fines":
        rules.append(("decimal_8_2", "amount", amount_violation()))
    return rules


def check_row_rules(lib: Lending) -> DataFrame:
    """Every row-local rule (NULLs, status values, sizes) with one scan per table."""
    frames = []
    for t in TABLES:
        rules = row_rules(t)
        counts = lib.table(t).agg(*[F.count_if(cond).alias(f"{rule}:{c}") for rule, c, cond in rules])
        rows = counts.unpivot([], [f"{rule}:{c}" for rule, c, _ in rules], "rule_column", "violations")
        frames.append(rows.select(
            F.lit(t).alias("table_name"),
            F.split("rule_column", ":")[0].alias("rule"),
            F.split("rule_column", ":")[1].alias("column_name"),
            F.col("violations").cast("long").alias("violations"),
        ))
    return _union(frames)


def integrity_report(lib: Lending) -> DataFrame:
    """Every integrity rule over the seven tables, 57 rows.

    Row-local rules share one aggregate per table; key rules aggregate the
    key columns.
    """
    return _union([check_row_rules(lib), check_unique_keys(lib), check_foreign_keys(lib)])


def violations_per_table(report: DataFrame) -> DataFrame:
    """table_name, violations: the sum of each table's rows in an integrity report."""
    return report.groupBy("table_name").agg(F.sum("violations").cast("long").alias("violations"))


# --- row-level tags --------------------------------------------------------

def _tag(condition: Column, rule: str, column: str) -> Column:
    return F.when(condition, F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name")))


def _flagged(values: DataFrame, column: str, flag: str) -> DataFrame:
    """The values with a flag to join to rows, broadcast if they are few."""
    found = values.select(column, F.lit(True).alias(flag)).checkpoint()
    return F.broadcast(found) if found.count() <= BROADCAST_VALUES else found


def tag_rows(lib: Lending, table: str) -> DataFrame:
    """Every stored row of a table with `tags`: the rules it breaks (empty if none).

    Key rules join the rows to per-value sets (repeated keys, orphan
    references), each built by an aggregate, so no raw row is matched against
    another raw row. These sets are found when the function is called: few
    values are sent to the rows, and only many are shuffled to meet them.
    """
    df = lib.table(table)
    shared_dir(df.sparkSession)
    tags: list[Column] = [_tag(not_null_violation(c), "not_null", c) for c in REQUIRED[table]]
    for t, c in UNIQUE:
        if t != table:
            continue
        flag = f"_dup_{c}"
        repeated = _flagged(repeated_values(df, c), c, flag)
        df = df.join(repeated, c, "left")
        tags.append(_tag(F.coalesce(F.col(flag), F.lit(False)), "unique", c))
    for child, fk, parent, pk in FOREIGN_KEYS:
        if child != table:
            continue
        flag = f"_orphan_{fk}"
        orphans = _flagged(orphan_values(lib.table(child), fk, lib.table(parent), pk), fk, flag)
        df = df.join(orphans, fk, "left")
        tags.append(_tag(F.coalesce(F.col(flag), F.lit(False)), "foreign_key", fk))
    if table == "loans":
        tags.append(_tag(status_violation(), "status_domain", "status"))
    tags += [_tag(length_violation(c, n), "max_length", c) for t, c, n in MAX_LENGTH if t == table]
    if table == "fines":
        tags.append(_tag(amount_violation(), "decimal_8_2", "amount"))
    return df.select(
        *column_names(table),
        F.filter(F.array(*tags), lambda x: x.isNotNull()).alias("tags"),
    )


def quarantine_tags(tagged: DataFrame, table: str) -> DataFrame:
    """table_name, row_key, rule, column_name: one row per distinct broken rule of a row key."""
    return (
        tagged.where(F.size("tags") > 0)
        .select(F.col(KEYS[table]).alias("row_key"), F.explode("tags").alias("t"))
        .select(
            F.lit(table).alias("table_name"),
            "row_key",
            F.col("t.rule").alias("rule"),
            F.col("t.column_name").alias("column_name"),
        )
        .distinct()
    )


def quarantine_invalid_rows(lib: Lending) -> DataFrame:
    """Tags of every stored row that breaks a rule, over the seven tables."""
    return _union([quarantine_tags(tag_rows(lib, t), t) for t in TABLES])


def split_clean_and_quarantined(lib: Lending, table: str) -> DataFrame:
    """Rows of a table with `quality` = 'clean' or 'quarantine' and their tags.

    Every stored row lands in exactly one of the two parts.
    """
    tagged = tag_rows(lib, table)
    return tagged.withColumn(
        "quality", F.when(F.size("tags") > 0, F.lit("quarantine")).otherwise(F.lit("clean"))
    )


# --- the same rules as DuckDB SQL, over views named after the tables -------

def _sql_rows(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


CHECK_NOT_NULL_SQL = _sql_rows([
    f"SELECT '{t}' AS table_name, 'not_null' AS rule, '{c}' AS column_name, "
    f"(count(*) FILTER (WHERE {c} IS NULL))::BIGINT AS violations FROM {t}"
    for t in TABLES for c in REQUIRED[t]
])

CHECK_UNIQUE_KEYS_SQL = _sql_rows([
    f"SELECT '{t}' AS table_name, 'unique' AS rule, '{c}' AS column_name, count(*)::BIGINT AS violations "
    f"FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) >= 2)"
    for t, c in UNIQUE
])

CHECK_FOREIGN_KEYS_SQL = _sql_rows([
    f"SELECT '{ch}' AS table_name, 'foreign_key' AS rule, '{fk}' AS column_name, count(*)::BIGINT AS violations "
    f"FROM {ch} WHERE {fk} IS NOT NULL AND {fk} NOT IN (SELECT {pk} FROM {pa} WHERE {pk} IS NOT NULL)"
    for ch, fk, pa, pk in FOREIGN_KEYS
])

CHECK_STATUS_DOMAIN_SQL = (
    "SELECT 'loans' AS table_name, 'status_domain' AS rule, 'status' AS column_name, "
    "(count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('active', 'returned', 'overdue')))::BIGINT "
    "AS violations FROM loans"
)

CHECK_TYPE_BOUNDS_SQL = _sql_rows([
    f"SELECT '{t}' AS table_name, 'max_length' AS rule, '{c}' AS column_name, "
    f"(count(*) FILTER (WHERE length({c}) > {n}))::BIGINT AS violations FROM {t}"
    for t, c, n in MAX_LENGTH
] + [
    "SELECT 'fines' AS table_name, 'decimal_8_2' AS rule, 'amount' AS column_name, "
    "(count(*) FILTER (WHERE abs(amount) >= 1000000))::BIGINT AS violations FROM fines"
])

INTEGRITY_REPORT_SQL = _sql_rows([
    CHECK_NOT_NULL_SQL, CHECK_UNIQUE_KEYS_SQL, CHECK_FOREIGN_KEYS_SQL, CHECK_STATUS_DOMAIN_SQL, CHECK_TYPE_BOUNDS_SQL
])

QUARANTINE_INVALID_ROWS_SQL = "SELECT DISTINCT * FROM (\n" + _sql_rows(
    [
        f"SELECT '{t}' AS table_name, {KEYS[t]} AS row_key, 'not_null' AS rule, '{c}' AS column_name "
        f"FROM {t} WHERE {c} IS NULL"
        for t in TABLES for c in REQUIRED[t]
    ]
    + [
        f"SELECT '{t}', {KEYS[t]}, 'unique', '{c}' FROM {t} "
        f"WHERE {c} IN (SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) >= 2)"
        for t, c in UNIQUE
    ]
    + [
        f"SELECT '{ch}', {KEYS[ch]}, 'foreign_key', '{fk}' FROM {ch} "
        f"WHERE {fk} IS NOT NULL AND {fk} NOT IN (SELECT {pk} FROM {pa} WHERE {pk} IS NOT NULL)"
        for ch, fk, pa, pk in FOREIGN_KEYS
    ]
    + [
        "SELECT 'loans', loan_id, 'status_domain', 'status' FROM loans "
        "WHERE status IS NOT NULL AND status NOT IN ('active', 'returned', 'overdue')"
    ]
    + [f"SELECT '{t}', {KEYS[t]}, 'max_length', '{c}' FROM {t} WHERE length({c}) > {n}" for t, c, n in MAX_LENGTH]
    + ["SELECT 'fines', fine_id, 'decimal_8_2', 'amount' FROM fines WHERE abs(amount) >= 1000000"]
) + "\n)"
