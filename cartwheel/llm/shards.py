"""Shards of near equal size, from fixed virtual slots and a versioned slot map.

The id of a record decides its slot for good.  A small table, the slot map, says
which shard holds each slot.  Rebalancing, also onto more shards, edits that map
and publishes it as a new version: slots stay where they are as long as their
shard has room, so only few records move.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.positions import placed

#: Number of virtual slots.  It bounds the slot map and must never change for a corpus.
SLOTS = 4096


def record_size(text: Column) -> Column:
    """Bytes that a record takes: those of its text (none for null) and one to end it."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def slot_of() -> Column:
    """The slot of a record, from its ``doc_id``; records without one are told apart by their text."""
    return F.pmod(F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id")), F.lit(SLOTS)).cast("int")


def slot_sizes(docs: DataFrame) -> DataFrame:
    """``slot, bytes`` for every slot, empty ones included."""
    sizes = docs.groupBy(slot_of().alias("slot")).agg(F.sum(record_size(F.col("text"))).alias("bytes"))
    slots = docs.sparkSession.range(SLOTS).select(F.col("id").cast("int").alias("slot"))
    return slots.join(sizes, "slot", "left").fillna(0, ["bytes"])


def even_map(spark: SparkSession, shards: int) -> DataFrame:
    """A first slot map, ``slot, shard``: slots dealt in turn, whatever they hold."""
    slot = F.col("id").cast("int")
    return spark.range(SLOTS).select(slot.alias("slot"), (slot % shards).cast("int").alias("shard"))


def rebalanced(slot_map: DataFrame, sizes: DataFrame, shards: int) -> DataFrame:
    """Edit a slot map so that ``shards`` shards hold nearly the same number of bytes.

    Every shard keeps its largest slots up to an even share.  The others move, the
    largest first, each to the shard with the fewest bytes so far.  All work is on
    the slot map, which has :data:`SLOTS` rows however many records there are.
    """
    total = F.sum("bytes").over(Window.partitionBy())
    held = F.sum("bytes").over(Window.partitionBy("shard").orderBy(F.desc("bytes"), "slot").rowsBetween(Window.unboundedPreceding, 0))
    fits = (F.col("shard") < shards) & (held * shards <= total)
    slots = slot_map.select("slot", "shard").join(sizes, "slot")
    slots = slots.select("slot", "shard", "bytes", F.coalesce(fits, F.lit(False)).alias("stays"))
    gathered = slots.agg(
        F.expr("array_sort(collect_list(case when not stays then struct(-bytes as less, slot) end))").alias("moving"),
        F.expr("collect_list(case when stays then struct(shard, bytes, slot) end)").alias("staying"),
    )
    # Loads are kept in order, so that the first shard is always the emptiest.
    loads = F.expr(f"""
        array_sort(transform(sequence(0, {shards - 1}), s ->
            struct(aggregate(filter(staying, x -> x.shard = s), 0L, (sum, x) -> sum + x.bytes) as load, s as shard)))
    """)
    filled = F.expr("""
        aggregate(moving, struct(loads, cast(array() as array<struct<slot: int, shard: int>>) as moved), (state, x) -> struct(
            array_sort(concat(slice(state.loads, 2, size(state.loads)),
                array(struct(state.loads[0].load - x.less as load, state.loads[0].shard as shard)))) as loads,
            concat(state.moved, array(struct(x.slot as slot, state.loads[0].shard as shard))) as moved
        )).moved
    """)
    edited = gathered.withColumn("loads", loads).select(
        F.explode(F.concat(F.expr("transform(staying, x -> struct(x.slot as slot, x.shard as shard))"), filled)).alias("entry")
    )
    return edited.select("entry.*")


def publish(slot_map: DataFrame, folder: str) -> int:
    """Store a slot map as the next version below ``folder`` and return its number; older versions stay."""
    spark = slot_map.sparkSession
    try:
        version = spark.read.parquet(folder).agg(F.max("version")).first()[0] + 1
    except AnalysisException:  # the first one
        version = 1
    slot_map.select("slot", "shard").coalesce(1).write.parquet(f"{folder}/version={version}")
    return version


def published(spark: SparkSession, folder: str, version: int) -> DataFrame:
    """The slot map that :func:`publish` stored under a number."""
    return spark.read.schema("slot int, shard int").parquet(f"{folder}/version={version}")


def write_shards(docs: DataFrame, slot_map: DataFrame, folder: str) -> None:
    """Write every record below ``folder/shard=<n>`` by a slot map.

    All columns are kept, and ``slot`` is added; columns of the table's own named
    ``slot`` or ``shard`` are replaced.  Null ids and texts stay null.
    """
    dealt = docs.withColumn("slot", slot_of()).drop("shard").join(F.broadcast(slot_map), "slot")  # SLOTS rows
    # Ranges hold near equal numbers of records, mostly of one shard each, so that tasks write few files.
    dealt.repartitionByRange("shard", "slot", "doc_id").write.partitionBy("shard").parquet(folder)


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The texts that :func:`write_shards` wrote: ``doc_id, text, slot, shard``."""
    return spark.read.schema("doc_id long, text string, slot int, shard int").parquet(folder)


def shard_index(shards: DataFrame) -> DataFrame:
    """Where every record of written shards is: ``doc_id, size, text_crc32, shard, slot, place``.

    ``place`` counts the records of a shard from 0 on, by slot and ``doc_id``.
    """
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    rows = shards.select("doc_id", record_size(F.col("text")).alias("size"), checksum.alias("text_crc32"), "shard", "slot")
    rows = placed(rows, [F.col(x) for x in ("shard", "slot", "doc_id", "text_crc32")])
    first = rows.groupBy("shard").agg(F.min("place").alias("first"))
    return rows.join(F.broadcast(first), "shard").withColumn("place", F.col("place") - F.col("first")).drop("first")
