"""Bloom filters of key values, kept as small tables.

A filter tells which values a stored column cannot hold, at about one byte per
stored key. It is a table of 64-bit words: a key's hash picks a word and four
of its bits. Building and asking one are plain aggregates and joins, so
filters of any size stay distributed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS_PER_WORD = 8
FILTER_SCHEMA = "depth int, word long, bits long"


def _word(key: Column, depth: Column) -> Column:
    """The first `depth` bits of the key's hash."""
    return F.call_function("shiftrightunsigned", F.xxhash64(key), F.lit(64) - depth)


def _bits(key: Column) -> Column:
    """Four bits of a word, from the last bits of the key's hash."""
    bit = lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(F.xxhash64(key), 6 * i).bitwiseAND(63).cast("int"))
    return bit(0).bitwiseOR(bit(1)).bitwiseOR(bit(2)).bitwiseOR(bit(3))


def build_filter(keys: DataFrame, n_keys: int) -> DataFrame:
    """The filter of a one-column frame that holds about `n_keys` values; NULLs are left out."""
    key = F.col(keys.columns[0])
    depth = F.lit(min(40, max(1, (n_keys // KEYS_PER_WORD).bit_length())))
    return (keys.where(key.isNotNull()).select(depth.alias("depth"), _word(key, depth).alias("word"), _bits(key).alias("bits"))
            .groupBy("depth", "word").agg(F.bit_or("bits").alias("bits")))


def may_hold(values: DataFrame, filters: DataFrame) -> DataFrame:
    """Distinct values of a one-column frame that some filter may hold, with all other columns of `filters`.

    A value that a filter was built with is always among them, others rarely.
    """
    name = values.columns[0]
    depths = [r.depth for r in filters.select("depth").distinct().collect()]  # at most 40
    key = F.col(name)
    asked = values.where(key.isNotNull()).distinct().withColumn("depth", F.explode(F.lit(depths).cast("array<int>")))
    asked = asked.select(key, "depth", _word(key, F.col("depth")).alias("word"), _bits(key).alias("_own"))
    rest = [c for c in filters.columns if c not in ("depth", "word", "bits")]
    return asked.join(filters, ["depth", "word"]).where(F.col("bits").bitwiseAND(F.col("_own")) == F.col("_own")).select(name, *rest).distinct()
