"""Stable sharding by weighted rendezvous hashing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.operators.paging import rank_within
from shopledger.sources.tables import table_path

SHARDS = 8


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard of ``key``, from 0 to ``len(weights) - 1``.

    Every shard draws a number from the hash of the key and its own index, and
    the highest draw wins; a shard gets keys in proportion to its weight. A new
    shard changes no other shard's draw, so it only takes keys into itself, and
    removing the last one only spreads its own keys. NULL is a key like others.
    """
    key = F.coalesce(key.cast("string"), F.lit(""))

    def draw(shard: int, weight: float) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(shard), key), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((F.lit(-float(weight)) / F.log(uniform)).alias("draw"), F.lit(shard).alias("shard"))

    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")
    return F.array_max(F.array(*[draw(s, w) for s, w in enumerate(weights)]))["shard"]


def shard_documents(docs: DataFrame, weights: Sequence[float] = (1.0,) * SHARDS) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot, grown_shard)`` for every row of ``docs``.

    ``shard`` depends on ``doc_id`` and the weights alone. ``slot`` numbers the
    rows of a shard from 0 without gaps in the order of ``doc_id``.
    ``grown_shard`` is the shard after adding one more of the last one's weight.
    ``size`` is the text's length in UTF-8 bytes plus 1. A NULL text counts as an
    empty one; rows that share an id, or have none, share a shard.

    Rows are numbered by range, so that a shard is never inside one task.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(1)).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        rendezvous_shard(F.col("doc_id"), weights).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [*weights, weights[-1]]).alias("grown_shard"),
    )
    order = [F.col(c).asc_nulls_first() for c in ("doc_id", "text_crc32", "size")]
    ranked = rank_within(placed, ["shard"], order, "slot")
    return ranked.select("doc_id", "size", "text_crc32", "shard", (F.col("slot") - 1).alias("slot"), "grown_shard")


def documents_in_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight equal shards that depend on the document's id and the shard count."""
    placed = shard_documents(spark.read.parquet(table_path(tables_dir, "documents")))
    return placed.withColumn("law", F.lit("key"))
