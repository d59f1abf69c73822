"""Mix sources of documents to target weights by repeating documents.

Each source gets a share of the mix by its weight, but no more than a set number
of repetitions of its own text; what a small source can't give goes to the others.
The share over the source's size is its repetition rate. A rate of 1.3 takes
every document once and three in ten a second time, chosen by a hash.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopledger.llm.hashed_words import WHITE_SPACE_SPLITS, text_slices
from shopledger.sources.tables import table_path

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_REPEATS = 2.0


@F.arrow_udf(T.LongType())
def word_count(text: pa.Array) -> pa.Array:
    """The number of words between white space; 0 for a NULL text."""
    counts = [np.zeros(0, np.int64)]
    for _, data, offsets in text_slices(text):
        in_word = WHITE_SPACE_SPLITS[data].astype(bool)
        begins = in_word.copy()
        begins[1:] &= ~in_word[:-1]
        firsts = offsets[:-1][offsets[:-1] < len(data)]
        begins[firsts] = in_word[firsts]
        counts.append(np.diff(np.append(0, np.cumsum(begins))[offsets]))
    return pa.array(np.concatenate(counts), pa.int64())


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST_REPEATS) -> DataFrame:
    """``(source, source_size, target)``: how much a mix takes from each source.

    ``sizes`` has one row ``(source, source_size)`` for each source. The sources
    take the ``weights`` in turn, in the order of their names by code point with
    NULL last. Together they give ``share`` times all sizes, each in proportion to
    its weight but at most ``most`` times its own size; the rest is shared among
    those below that limit in the same way.

    Every source is filled at a speed of its weight until it is full. It is full in
    the end if the sum is not yet reached at the moment when it fills up. These
    steps run in one task, over one row for each source.
    """
    if not weights or min(weights) <= 0 or share < 0 or most < 0:
        raise ValueError("weights need to be above 0, share and most at least 0")
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    filling = sizes.select(
        "source",
        "source_size",
        F.get(F.array(*[F.lit(float(w)) for w in weights]), turn).alias("weight"),
        (F.col("source_size") * F.lit(float(most))).alias("limit"),
        (F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))).alias("total"),
    ).withColumn("full_at", F.col("limit") / F.col("weight"))
    by_time = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    so_far, later = by_time.rowsBetween(Window.unboundedPreceding, 0), by_time.rowsBetween(1, Window.unboundedFollowing)
    given = F.sum("limit").over(so_far) + F.col("full_at") * F.coalesce(F.sum("weight").over(later), F.lit(0.0))
    ended = filling.withColumn("is_full", given <= F.col("total"))
    rest = F.col("total") - F.coalesce(F.sum(F.when(F.col("is_full"), F.col("limit"))).over(Window.partitionBy()), F.lit(0.0))
    speed = F.sum(F.when(~F.col("is_full"), F.col("weight"))).over(Window.partitionBy())
    target = F.when(F.col("is_full"), F.col("limit")).otherwise(F.least(F.col("limit"), F.col("weight") * rest / speed))
    return ended.select("source", "source_size", target.alias("target"))


def copies_at_rate(rate: Column, key: Column, seed: int = 0) -> Column:
    """``rate`` rounded down, and one more with the rest as its probability, by a hash of ``key``."""
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / F.lit(float(1 << 53))
    whole = F.floor(rate)
    return (whole + (draw < rate - whole).cast("int")).cast("int")


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST_REPEATS, seed: int = 0
) -> DataFrame:
    """``(document, size, source_size, target, copies)`` for every row of ``docs``.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; ``document`` holds all its
    columns. ``size`` is the number of words, 0 for a NULL or blank text. See
    :func:`source_targets` for ``target``, the words wanted from the row's source.
    ``copies`` is how often the mix has the document; it depends on the seed, the
    document's id and text and the source's rate alone, so that a rerun agrees and
    equal rows are taken alike. NULL is a source like others.
    """
    sized = docs.select(F.struct(*docs.columns).alias("document"), word_count(F.col("text").cast("string")).alias("size"))
    sizes = sized.groupBy(F.col("document.source").alias("source")).agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    key = F.struct("document.doc_id", "document.text")
    drawn = sized.withColumn("key", F.xxhash64(key))
    return drawn.join(targets, F.col("document.source").eqNullSafe(F.col("source"))).select(
        "document", "size", "source_size", "target", copies_at_rate(rate, F.col("key"), seed).alias("copies")
    )


def repeated_documents(mix: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as it has copies."""
    return mix.where("copies > 0").select("document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")


def documents_in_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix by source weights takes from every document."""
    mix = mix_sources(spark.read.parquet(table_path(tables_dir, "documents")))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mix.select("document.doc_id", "size", "source_size", "target", taken)
