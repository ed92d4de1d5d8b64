"""Rendezvous hashing of records over weighted shards, in Spark expressions only.

Each record scores every shard by a hash of its key and the shard's number and
goes to the best one.  Adding a shard changes a record's place only if the new
shard wins, so records move into the new shard and nowhere else.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from waterline.llm.stored import stored

ROWS_PER_GROUP = 100_000


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to len(weights) - 1) of a key; a shard's share of keys follows its weight.

    A shard of weight 0 gets nothing; records whose key is null share one shard.
    """
    def score(shard: int, weight: float) -> Column:
        share = (F.pmod(F.xxhash64(key, F.lit(shard)), F.lit(2**52)) + 0.5) / float(2**52)
        return F.struct((-F.ln(share) / weight).alias("score"), F.lit(shard).alias("shard"))

    return F.array_min(F.array(*[score(i, w) for i, w in enumerate(weights) if w > 0]))["shard"]


def with_slots(placed: DataFrame, shard: str, key: str, rows: int) -> DataFrame:
    """Add ``slot``, numbering the rows of every shard from 0 without gaps.

    Each shard is numbered in groups of about ROWS_PER_GROUP rows, so that no task holds a whole shard.
    """
    groups = 1 + rows // ROWS_PER_GROUP
    split = placed.withColumn("_group", F.pmod(F.xxhash64(key, F.lit("slot")), F.lit(groups)))
    counts = split.groupBy(shard, "_group").count()
    before = Window.partitionBy(shard).orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(shard, "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(shard, "_group").orderBy(key)
    return (split.withColumn("_place", F.row_number().over(inside) - 1).join(offsets, [shard, "_group"])
            .withColumn("slot", F.col("_before") + F.col("_place")).drop("_group", "_before", "_place"))


def shard_documents(docs: DataFrame, weights: Sequence[float], id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Each document's shard and slot: (id, size, text_crc32, law, shard, slot, grown_shard).

    ``size`` is the text's UTF-8 bytes plus 8 for the id; a null text counts as empty.
    ``grown_shard`` is the shard after one more of the mean weight is added.  Rows with the
    same id go to the same shard; other columns are ignored; no rows give no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    key = F.col(id_col)
    placed = stored(docs.select(
        id_col, (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), rendezvous_shard(key, weights).alias("shard"),
        rendezvous_shard(key, [*weights, sum(weights) / len(weights)]).alias("grown_shard")), "shards")
    return with_slots(placed, "shard", id_col, placed.count()).select(
        id_col, "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def write_shards(docs: DataFrame, path: str, weights: Sequence[float], id_col: str = "doc_id") -> None:
    """Write ``docs`` under ``path``, one folder ``shard=N`` for each shard, large shards in several files."""
    (docs.withColumn("shard", rendezvous_shard(F.col(id_col), weights)).hint("rebalance", "shard")
     .write.partitionBy("shard").parquet(path))
