"""Sharding through fixed virtual slots.

Records are hashed into a fixed number of slots. The slots' bytes decide which
shard holds which slot, and that small table is stored in versions. Rebalancing
edits the table, so only the records of moved slots change their shard.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096

MAP_SCHEMA = "slot int, shard int, n_rows bigint, n_bytes bigint, version int"


def record_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text and one more for its end; a null text has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 1


def slot_of(key: Column, slots: int = SLOTS) -> Column:
    """The virtual slot of a record; null keys share one slot."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Rows and bytes of every slot, empty ones included. ``records`` has ``virtual_slot`` and ``size``."""
    found = records.groupBy(F.col("virtual_slot").alias("slot")).agg(
        F.count("*").alias("n_rows"), F.sum("size").alias("n_bytes"))
    every = records.sparkSession.range(slots).select(F.col("id").cast("int").alias("slot"))
    return every.join(found, "slot", "left").na.fill(0, ["n_rows", "n_bytes"])


def assign_slots(sizes: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """The next version of the slot-to-shard map.

    Without a current map every slot is free. With one, a shard keeps its slots,
    the largest first, while they fit into its equal share of all bytes; the
    rest, and slots of shards that no longer exist, are free. Free slots then go
    in order of size, each to the shard that is least full. The map has one row
    for each slot whatever the number of records, so one task can hold it.
    """
    if current is None:
        placed = sizes.withColumns({"shard": F.lit(None).cast("int"), "version": F.lit(0)})
    else:
        share = F.sum("n_bytes").over(Window.partitionBy()) / F.lit(shards)
        filled = F.sum("n_bytes").over(Window.partitionBy("shard").orderBy(F.desc("n_bytes"), "slot"))
        placed = (sizes.join(current.select("slot", "shard", "version"), "slot", "left")
                  .withColumns({"share": share, "filled": filled})
                  .withColumn("shard", F.when((F.col("shard") < shards) & (F.col("filled") <= F.col("share")), F.col("shard"))))
    slots = F.array_sort(F.collect_list(F.struct((-F.col("n_bytes")).alias("order"), "slot", "shard", "n_rows", "n_bytes")))
    kept = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.aggregate(
        "slots", F.lit(0).cast("bigint"), lambda a, x: a + F.when(x["shard"] == s, x["n_bytes"]).otherwise(0)))

    def place(seen: Column, x: Column) -> Column:
        least = (F.array_position(seen["load"], F.array_min(seen["load"])) - 1).cast("int")
        load = F.transform(seen["load"], lambda v, i: v + F.when(i == least, x["n_bytes"]).otherwise(0))
        return F.struct(load.alias("load"), F.concat(seen["home"], F.array(least)).alias("home"))

    zero = F.struct(kept.alias("load"), F.array().cast("array<int>").alias("home"))
    free = F.filter("slots", lambda x: x["shard"].isNull())
    return (placed.agg(slots.alias("slots"), (F.coalesce(F.max("version"), F.lit(0)) + 1).alias("version"))
            .withColumn("free", free)
            .withColumn("home", F.aggregate("free", zero, place, lambda seen: seen["home"]))
            .select("version", F.explode(F.concat(
                F.filter("slots", lambda x: x["shard"].isNotNull()),
                F.zip_with("free", "home", lambda x, s: x.withField("shard", s)))).alias("x"))
            .select("x.slot", "x.shard", "x.n_rows", "x.n_bytes", "version"))


def save_map(slot_map: DataFrame, folder: str) -> None:
    """Add a version to the stored map; earlier versions stay readable."""
    slot_map.coalesce(1).write.mode("append").partitionBy("version").parquet(folder)


def load_map(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """One stored version of the map, the newest unless a version is given."""
    versions = spark.read.schema(MAP_SCHEMA).parquet(folder)
    if version is None:
        version = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == version)


def newest_map(spark: SparkSession, folder: str) -> DataFrame | None:
    """The newest stored map, or none if the folder is missing or empty."""
    try:
        newest = load_map(spark, folder)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return None if newest.isEmpty() else newest


def place_records(records: DataFrame, slot_map: DataFrame, order: str) -> DataFrame:
    """Give each record its shard and its gapless place in the shard, from 0.

    A slot's records follow those of the shard's earlier slots, so numbering
    needs the rows of one slot together, never those of a shard. Rows equal in
    ``order`` are numbered in any order.
    """
    before = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slot_map.select(F.col("slot").alias("virtual_slot"), "shard",
                              F.coalesce(F.sum("n_rows").over(before), F.lit(0)).alias("offset"))
    rank = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(order))
    return (records.withColumn("rank", rank).join(F.broadcast(offsets), "virtual_slot")
            .withColumn("place", F.col("offset") + F.col("rank") - 1).drop("offset", "rank"))


def shard_documents(docs: DataFrame, folder: str, shards: int = 16, slots: int = SLOTS) -> DataFrame:
    """Spread documents over shards of nearly equal bytes.

    ``docs`` has ``doc_id`` and ``text``; further columns are ignored. A map
    already in ``folder`` is rebalanced, so most documents keep their shard; the
    new map is stored there as its next version. Returns doc_id, size,
    text_crc32 (0 for a null or empty text), virtual_slot, shard and place. An
    empty table gives no rows.
    """
    records = docs.select("doc_id", record_bytes(F.col("text")).alias("size"),
                          F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
                          slot_of(F.col("doc_id"), slots).alias("virtual_slot"))
    save_map(assign_slots(slot_sizes(records, slots), shards, newest_map(docs.sparkSession, folder)), folder)
    return place_records(records, load_map(docs.sparkSession, folder), "doc_id")
