"""Sharding by fixed virtual slots and a stored, versioned map from slots to shards.

Records hash into a fixed number of slots. Shards are sets of slots, so
rebalancing edits a small map and moves whole slots, and never rehashes
records. Every edit is stored as a new version of the map.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from circula.session import run_dir, shared_dir
from circula.sources.tables import table_path

SLOTS = 8192
SHARDS = 24
RECORD_BYTES = 8  # what a record takes besides its text


def slot_of(*keys: str, slots: int = SLOTS):
    """The fixed virtual slot of a record."""
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


def first_map(spark: SparkSession, shards: int, slots: int = SLOTS) -> DataFrame:
    """A map `(virtual_slot, shard)` that deals the slots out in turn."""
    return spark.range(slots).select(F.col("id").cast("int").alias("virtual_slot"), (F.col("id") % shards).cast("int").alias("shard"))


def rebalance(slot_map: DataFrame, slot_bytes: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Edits a map so that `shards` shards hold nearly equal bytes, moving few slots.

    Each shard keeps its slots, largest first, as far as they fit into an equal
    share of all bytes. The other slots, and those of shards that no longer
    exist, go one by one, largest first, to the shard with the fewest bytes.
    `slot_bytes(virtual_slot, bytes)` may lack empty slots. The map has a fixed
    number of rows whatever the data, so it is edited as one array.
    """
    known = slot_map.join(F.broadcast(slot_bytes), "virtual_slot", "left").select(
        "virtual_slot", "shard", F.coalesce("bytes", F.lit(0)).alias("bytes"))
    largest_first = Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot")
    fair = F.sum("bytes").over(Window.partitionBy()) / shards
    stays = (F.col("shard") < shards) & (F.sum("bytes").over(largest_first) <= fair)
    known = known.select("virtual_slot", "shard", "bytes", stays.alias("stays"))

    loads = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.aggregate(
        F.filter("kept", lambda k: k["shard"] == s), F.lit(0).cast("long"), lambda total, k: total + k["bytes"]))

    def put(state, slot):
        lightest = F.array_position(state["loads"], F.array_min(state["loads"])).cast("int") - 1
        return F.transform(F.array(lightest), lambda to: F.struct(
            F.transform(state["loads"], lambda held, s: F.when(s == to, held + slot["bytes"]).otherwise(held)).alias("loads"),
            F.concat(state["moved"], F.array(F.struct(slot["virtual_slot"].alias("virtual_slot"), to.alias("shard")))).alias("moved")))[0]

    none = F.array().cast("array<struct<virtual_slot:int,shard:int>>")
    slots = known.groupBy().agg(
        F.collect_list(F.when(F.col("stays"), F.struct("virtual_slot", "shard", "bytes"))).alias("kept"),
        F.sort_array(F.collect_list(F.when(~F.col("stays"), F.struct("bytes", "virtual_slot"))), asc=False).alias("free"))
    moved = F.aggregate("free", F.struct(loads.alias("loads"), none.alias("moved")), put, lambda state: state["moved"])
    kept = F.transform("kept", lambda k: F.struct(k["virtual_slot"].alias("virtual_slot"), k["shard"].alias("shard")))
    return slots.select(F.inline(F.concat(kept, moved)))


def save_map(slot_map: DataFrame, path: str, version: int) -> DataFrame:
    """Stores a map as a new version and reads it back; an existing version is never overwritten."""
    slot_map.coalesce(1).write.parquet(f"{path}/version={version}")
    return slot_map.sparkSession.read.schema("virtual_slot int, shard int").parquet(f"{path}/version={version}")


def newest_map(spark: SparkSession, path: str) -> DataFrame:
    """The stored map with the highest version."""
    maps = spark.read.schema("virtual_slot int, shard int, version int").parquet(path)
    return maps.where(F.col("version") == maps.agg(F.max("version")).first()[0]).drop("version")


def place_records(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Adds `shard` and `slot`, the record's place in its shard, counted from 0 without gaps.

    `records` has `virtual_slot`, `doc_id`, `text_crc32` and `size`. Records
    are numbered within their virtual slot, after those of the shard's lower
    slots, so no task sorts a whole shard.
    """
    counts = slot_map.join(records.groupBy("virtual_slot").count(), "virtual_slot", "left").na.fill(0)
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("virtual_slot", "shard", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    return records.withColumn("slot", place.cast("long")).join(F.broadcast(offsets), "virtual_slot").withColumn(
        "slot", F.col("offset") + F.col("slot") - 1).drop("offset")


def shard_documents(spark: SparkSession, location: str) -> DataFrame:
    """Shards all documents by size.

    A NULL text takes no bytes besides the record's own; a row without a
    doc_id is placed by its text. Equal rows share a virtual slot and get a
    slot each.
    """
    shared_dir(spark)
    docs = spark.read.parquet(table_path(location, "documents"))
    text = F.coalesce("text", F.lit(""))
    records = docs.select(
        "doc_id", (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
    ).withColumn("virtual_slot", slot_of(F.coalesce("doc_id", "text_crc32"))).checkpoint()
    held = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"))
    maps = f"{run_dir(spark, 'slot_map')}"
    dealt = save_map(first_map(spark, SHARDS), maps, 1)
    even = save_map(rebalance(dealt, held), maps, 2)
    return place_records(records, even).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
