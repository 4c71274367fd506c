"""Stable shards by jump consistent hashing (Lamping and Veach, 2014), in DataFrame functions only.

A key's shard depends on the key and the number of shards alone. When shards are appended, a key stays
where it is or moves to a new shard; no table of ranges or ring positions is kept anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.storage import write_shared

# A key takes about ln(shards) jumps. These many cover nearly every key; the few keys that need more
# take the second, longer walk.
_USUAL_JUMPS = 24


def _walk(key: Column, shards: int, jumps: int) -> Column:
    """State after ``jumps`` jumps: ``at`` is the shard so far, ``next`` the one jumped to."""

    def jump(state: Column, step: Column) -> Column:
        chance = F.shiftrightunsigned(F.xxhash64(key, step), 33) + 1
        target = F.floor((state["next"] + 1) * (F.lit(float(1 << 31)) / chance)).cast("long")
        moved = F.struct(state["next"].alias("at"), target.alias("next"))
        return F.when(state["next"] < shards, moved).otherwise(state)

    start = F.struct(F.lit(-1).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(jumps)), start, jump)


def shard_of(key: Column, shards: int) -> Column:
    """The shard, 0 to ``shards`` - 1, of ``key``. NULL keys share one shard.

    Every jump goes forward, so ``shards`` jumps always suffice.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    usual = _walk(key, shards, min(_USUAL_JUMPS, shards))
    if shards <= _USUAL_JUMPS:
        return usual["at"].cast("int")
    whole = F.when(usual["next"] < shards, _walk(key, shards, shards)["at"]).otherwise(usual["at"])
    return whole.cast("int")


def number_within_shards(frame: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Add ``slot``, which counts the rows of each shard from 0 without gaps.

    Rows are numbered within the part of a shard that one input partition holds, and the parts follow
    one another. So no task sorts a whole shard, however large the shard or often repeated its keys.
    The frame is written to the shared checkpoint folder first: row numbers hold only for fixed rows.
    """
    part, row = f"{slot}_part", f"{slot}_row"
    rows = write_shared(
        frame.withColumns({part: F.spark_partition_id(), row: F.monotonically_increasing_id()}), "sharded-rows"
    )
    before = Window.partitionBy(shard).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(shard, part).count()
    offsets = parts.select(shard, part, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("slot_offset"))
    within = F.row_number().over(Window.partitionBy(shard, part).orderBy(row)) - 1
    numbered = rows.withColumn(slot, within).join(offsets, [shard, part])
    return numbered.withColumn(slot, F.col(slot) + F.col("slot_offset")).select(*frame.columns, slot)


def shard_documents(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Where each row of ``docs`` goes, one row per document.

    Returns the key, ``size`` (UTF-8 bytes of the text and 16 for the record), ``text_crc32``, ``law``
    (always ``key``: key and shard count decide), ``shard``, ``slot`` (position in the shard) and
    ``grown_shard`` (the shard once one more is appended). A NULL text has no bytes. Rows with one key
    share a shard. An empty table gives an empty result; other columns of ``docs`` are not read.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    placed = docs.select(
        key,
        (F.octet_length(content) + 16).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col(key), shards).alias("shard"),
        shard_of(F.col(key), shards + 1).alias("grown_shard"),
    )
    numbered = number_within_shards(placed)
    return numbered.select(key, "size", "text_crc32", "law", "shard", "slot", "grown_shard")
