"""Logged chats as training texts, each conversation once and at its full length.

A chat service logs a conversation again after every reply, so most log entries
are the beginning of a later one. Entries that begin another entry, and all but
one of several equal entries, are left out before rendering.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.sources.tables import ensure_checkpoint_dir, table_path

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def _prefix_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per turn: the hash of the conversation up to that turn."""
    for batch in batches:
        ids, lengths, hashes = [], [], []
        for conv_id, turns in zip(batch.column("conv_id").to_pylist(), batch.column("turns").to_pylist()):
            rolling = hashlib.blake2b(digest_size=16)
            for length, turn in enumerate(turns, 1):
                for part in (turn["role"], turn["text"]):
                    data = b"" if part is None else part.encode("utf-8", "surrogatepass")
                    rolling.update(b"%d:" % (-1 if part is None else len(data)) + data)
                ids.append(conv_id)
                lengths.append(len(turns) - length)
                hashes.append(rolling.digest())
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(lengths, pa.int64()), pa.array(hashes, pa.binary())],
            ["conv_id", "turns_left", "prefix"],
        )


def _rendered(turns: Column) -> Column:
    def one(turn: Column) -> Column:
        # A marker inside a text or role is broken up, so that neither can pose as a turn.
        role, text = (F.replace(F.coalesce(turn[of], F.lit(none)), F.lit("<|"), F.lit("< |")) for of, none in (("role", "unknown"), ("text", "")))
        return F.concat(F.lit(TURN_START), role, F.lit("\n"), text, F.lit(TURN_END + "\n"))

    return F.array_join(F.transform(turns, one), "")


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, n_turns, copies, rendered)`` of the conversations that no other one continues.

    ``turns`` needs ``conv_id`` (an integer), ``turn``, ``role`` and ``text``.
    Conversations are compared by the roles and texts of their turns in order.
    Of equal ones the smallest ``conv_id`` stays, with their number as ``copies``.

    Repeated rows count once; turns with the same number are ordered by role and
    text, those without a number come first. A NULL role is rendered as
    ``unknown``, a NULL text as an empty one; both differ from any value when
    comparing. Rows without ``conv_id`` belong to no conversation and are left out.

    Only 16-byte hashes are compared across conversations. One conversation has
    to fit into a row, as its rendered text does.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    whole = (
        turns.where("conv_id IS NOT NULL")
        .groupBy(F.col("conv_id").cast("bigint").alias("conv_id"))
        .agg(F.array_sort(F.collect_set(F.struct("turn", "role", "text"))).alias("turns"))
    )
    prefixes = whole.mapInArrow(_prefix_hashes, "conv_id bigint, turns_left bigint, prefix binary").checkpoint()
    complete = (
        prefixes.where("turns_left = 0")
        .groupBy("prefix")
        .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("copies"))
    )
    begun = prefixes.where("turns_left > 0").select("prefix").distinct()
    maximal = complete.join(begun, "prefix", "left_anti").select("conv_id", "copies")
    return whole.join(maximal, "conv_id").select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), "copies", _rendered(F.col("turns")).alias("rendered")
    )


def conversations_for_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged conversation once, at its full length, as one text with marked turns."""
    return maximal_conversations(spark.read.parquet(table_path(tables_dir, "conversations")))
