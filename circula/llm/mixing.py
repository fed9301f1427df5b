"""Mixing document sources to target weights, with a cap on how often a source repeats.

The targets come from capped water-filling: every source gets its share of
the budget by weight, sources above their cap are clamped to it, and what they
leave is shared again by weight until no source is above its cap. A source is
then taken in whole repetitions, and the rest of its target in a seeded order
of its documents; the document at the end of that order gives a part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from circula.llm.words import word_count
from circula.session import shared_dir
from circula.sources.tables import table_path

WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2
SEED = 17

# The seeded order of a source is cut into so many ranges. Sums per range show
# in which of them the source's target ends, so only its documents are sorted.
RANGES = 1 << 14
# A plan of at most so many sources (under 10 MB) is broadcast; a larger one is joined by shuffle.
BROADCAST_SOURCES = 100_000


def cycled_weights(sources: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """Gives the sources, in code point order with NULL last, the weights in turn."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    values = F.array(*(F.lit(float(w)) for w in weights))
    return sources.withColumn("weight", F.get(values, turn % len(weights)))


def capped_targets(sources: DataFrame, budget: float, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Adds `target` to `sources(source, words, weight)`; a budget above all caps gives the caps."""
    capped = F.col("words") * max_epochs
    level = None
    while True:
        clamped = F.lit(False) if level is None else F.col("weight") * level >= capped
        held, weight = sources.agg(F.sum(F.when(clamped, capped)), F.sum(F.when(~clamped, F.col("weight")))).first()
        if not weight:
            return sources.withColumn("target", capped.cast("double"))
        higher = max(0.0, budget - (held or 0)) / weight
        if level is not None and higher <= level:
            return sources.withColumn("target", F.least(capped, F.col("weight") * level).cast("double"))
        level = higher


def _place() -> Column:
    return F.shiftrightunsigned(F.col("_order"), 64 - RANGES.bit_length() + 1)


def plan_mix(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """Per source: whole repetitions, and where in its seeded order the remaining words end."""
    whole = F.when(F.col("words") > 0, F.floor(F.col("target") / F.col("words"))).otherwise(0)
    plan = sources.withColumn("whole", whole.cast("long")).withColumn(
        "rest", F.floor(F.col("target") - F.col("whole") * F.col("words")).cast("long"))
    ranges = sized.groupBy("source", _place().alias("range")).agg(F.sum("size").alias("held"))
    before = F.coalesce(F.sum("held").over(
        Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = ranges.withColumn("before", before).withColumnRenamed("source", "_source")
    last = ranges.join(plan, F.col("_source").eqNullSafe(F.col("source"))).where(
        "before < rest and rest <= before + held").select("_source", "range", "before")
    return plan.join(last, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        F.col("source").alias("_source"), F.struct("words", "target", "whole", "rest", F.coalesce("range", F.lit(-1)).alias("range"),
                                                  F.coalesce("before", F.lit(0)).alias("before")).alias("_plan"))


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, budget_share: float = BUDGET_SHARE,
        max_epochs: float = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """Decides how much of each row of `docs(doc_id, source, text, ...)` a mix takes.

    Returns `row` (all columns of the input, as a struct), `size` in words,
    `source_size`, the source's `target` in words, `whole` repetitions, and
    `part`: words of one more, partial repetition. Over a source, the taken
    words add up to its target, rounded down. The same rows and seed give the
    same mix on any partitioning. NULL texts have size 0 and add nothing; NULL
    is a source of its own; equal rows each count. An empty table gives an
    empty mix.
    """
    shared_dir(docs.sparkSession)
    rows = docs.select(F.struct("*").alias("row"), F.col("source"), word_count(F.col("text")).alias("size"),
                       F.xxhash64(F.lit(seed), F.col("doc_id")).alias("_order"))
    sized = rows.select("source", "size", "_order").checkpoint()
    return _apply(rows, sized, weights, budget_share, max_epochs)


def _apply(rows: DataFrame, sized: DataFrame, weights: Sequence[float], budget_share: float, max_epochs: float) -> DataFrame:
    sources = cycled_weights(sized.groupBy("source").agg(F.sum("size").alias("words")), weights).checkpoint()
    total = sources.agg(F.sum("words")).first()[0] or 0
    plan = plan_mix(sized, capped_targets(sources, budget_share * total, max_epochs)).checkpoint()
    if plan.count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    planned = rows.join(plan, F.col("source").eqNullSafe(F.col("_source")))
    out = lambda part: ["row", "size", F.col("_plan.words").alias("source_size"), F.col("_plan.target").alias("target"),
                        F.col("_plan.whole").alias("whole"), part.cast("long").alias("part")]
    clear = planned.where(_place() != F.col("_plan.range")).select(
        *out(F.when(_place() < F.col("_plan.range"), F.col("size")).otherwise(0)))
    order = Window.partitionBy("source").orderBy("_order", F.col("row.doc_id"), "size").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("_plan.rest") - F.col("_plan.before") - F.coalesce(F.sum("size").over(order), F.lit(0))
    last = planned.where(_place() == F.col("_plan.range")).select(*out(F.greatest(F.lit(0), F.least(F.col("size"), left))))
    return clear.unionByName(last)


def repeated_documents(docs: DataFrame) -> DataFrame:
    """The mix as rows: each document as often as it is taken, whole texts only.

    The partial repetition at the end of a source's order becomes a whole one
    if it covers at least half of the text, and is left out otherwise.
    """
    more = F.when((F.col("part") > 0) & (2 * F.col("part") >= F.col("size")), 1).otherwise(0)
    copies = F.array_repeat(F.lit(1), (F.col("whole") + more).cast("int"))
    return mix(docs).select("row", F.explode(copies)).select("row.*")


def mix_sources(spark: SparkSession, location: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    docs = spark.read.parquet(table_path(location, "documents"))
    shared_dir(spark)
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                        F.xxhash64(F.lit(SEED), F.col("doc_id")).alias("_order")).checkpoint()
    rows = sized.select(F.struct("doc_id").alias("row"), "source", "size", "_order")
    mixed = _apply(rows, sized, WEIGHTS, BUDGET_SHARE, MAX_EPOCHS)
    return mixed.select("row.doc_id", "size", "source_size", "target",
                        (F.col("whole") * F.col("size") + F.col("part")).alias("taken"), "whole")
