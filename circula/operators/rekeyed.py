"""Loans that a retried load entered again under new ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from circula.session import shared_dir

# Loans that agree in these columns match.
SAME = ("book_id", "reader_id", "loan_date")
# Consecutive matching loans that make a repeated run. Fewer may be several copies lent in one day.
RUN = 10
# Ids that one task looks through in order.
BLOCK = 1 << 16


def _first_alike(rows: DataFrame, *alike: str) -> DataFrame:
    """Each loan whose signature occurs at a smaller id, with the smallest such id."""
    first = rows.groupBy(*alike).agg(F.min("loan_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    return rows.join(first, list(alike)).where("loan_id > first").select("loan_id", F.col("first").alias("original_id"))


def _short_runs(loans: DataFrame) -> DataFrame:
    """Loans in runs of RUN consecutive ids, by more than one reader, that occurred before."""
    block = F.floor(F.col("loan_id") / BLOCK)
    blocks = F.array_distinct(F.array(block, F.floor((F.col("loan_id") - (RUN - 1)) / BLOCK)))
    ahead = Window.partitionBy("block").orderBy("loan_id").rowsBetween(0, RUN - 1)
    runs = (loans.withColumn("block", F.explode(blocks))
            .select("loan_id", "block", F.max("loan_id").over(ahead).alias("last"), F.collect_list(F.struct(*SAME)).over(ahead).alias("run"),
                    (F.min("reader_id").over(ahead) != F.max("reader_id").over(ahead)).alias("mixed"))
            .where((F.col("block") == block) & (F.col("last") == F.col("loan_id") + RUN - 1) & F.col("mixed"))
            .select("loan_id", F.xxhash64(F.lit(0), "run").alias("a"), F.xxhash64(F.lit(1), "run").alias("b")))
    return (_first_alike(runs, "a", "b").withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(RUN - 1))))
            .select((F.col("loan_id") + F.col("step")).alias("loan_id"), (F.col("original_id") + F.col("step")).alias("original_id")))


def _long_stretches(loans: DataFrame, forward: bool) -> DataFrame:
    """Loans deep inside one reader's consecutive loans, matched up to the next loan by another reader.

    A loan's signature covers all loans from it to that one, after it or before it.
    """
    by_reader = Window.partitionBy("reader_id").orderBy("loan_id")
    stretch = Window.partitionBy("reader_id", "stretch")
    edge = F.max("loan_id").over(stretch) + 1 if forward else F.min("loan_id").over(stretch) - 1
    rows = (loans.withColumn("stretch", F.col("loan_id") - F.row_number().over(by_reader))
            .withColumn("size", F.count("*").over(stretch)).where(F.col("size") >= RUN - 1)
            .withColumn("edge", edge).withColumn("away", F.abs(F.col("edge") - F.col("loan_id"))))
    to_edge = stretch.orderBy("away").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def signature(seed: int) -> Column:
        return F.bit_xor(F.xxhash64(F.lit(seed), "away", *SAME)).over(to_edge)

    others = loans.select(F.col("loan_id").alias("edge"), F.xxhash64(*SAME).alias("beyond"))
    signed = rows.select("loan_id", "edge", "away", signature(0).alias("a"), signature(1).alias("b")).where(F.col("away") >= RUN - 1)
    return _first_alike(signed.join(others, "edge"), "away", "a", "b", "beyond")


def rekeyed_loans(loans: DataFrame) -> DataFrame:
    """loan_id and original_id of each loan that repeats an earlier one under a new id.

    A loan is a repeat if it belongs to a run of at least ten consecutive ids, by
    more than one reader, in which every loan matches the loan a fixed distance
    before it. Of several originals the smallest id counts; an original that is a
    repeat itself is followed to its own. Loans with a NULL in a compared column match nothing.

    Runs are found by signatures of consecutive loans, grouped to their first
    occurrence, so no pairs of matching loans are formed. Only loans that match
    any other are looked at in order.
    """
    shared_dir(loans.sparkSession)
    alike = F.count("*").over(Window.partitionBy(*SAME))
    matching = (loans.select("loan_id", *SAME).dropna().distinct().withColumn("alike", alike).where("alike > 1").drop("alike").checkpoint())
    found = _short_runs(matching).unionByName(_long_stretches(matching, True)).unionByName(_long_stretches(matching, False))
    repeats = found.groupBy("loan_id").agg(F.min("original_id").alias("original_id")).checkpoint()
    while True:  # each pass doubles the distance followed
        onward = repeats.select(F.col("loan_id").alias("original_id"), F.col("original_id").alias("earlier"))
        followed = repeats.join(onward, "original_id", "left").checkpoint()
        repeats = followed.select("loan_id", F.coalesce("earlier", "original_id").alias("original_id"))
        if followed.where("earlier IS NOT NULL").isEmpty():
            return repeats


REKEYED_LOANS_SQL = """
WITH RECURSIVE l AS (SELECT DISTINCT loan_id, book_id, reader_id, loan_date FROM loans),
p AS (SELECT a.loan_id, a.reader_id, a.loan_id - b.loan_id AS k FROM l a JOIN l b USING (book_id, reader_id, loan_date) WHERE a.loan_id > b.loan_id),
i AS (SELECT *, loan_id - row_number() OVER (PARTITION BY k ORDER BY loan_id) AS run FROM p),
r AS (SELECT *, count(*) OVER w AS n, min(reader_id) OVER w <> max(reader_id) OVER w AS mixed FROM i WINDOW w AS (PARTITION BY k, run)),
o AS (SELECT loan_id, min(loan_id - k) AS original_id FROM r WHERE n >= 10 AND mixed GROUP BY loan_id),
f AS (SELECT loan_id, original_id FROM o UNION ALL SELECT f.loan_id, o.original_id FROM f JOIN o ON f.original_id = o.loan_id)
SELECT loan_id, min(original_id) AS original_id FROM f GROUP BY loan_id
"""
