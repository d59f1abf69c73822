"""Approximate nearest neighbours from a forest of sorted hash strings.

Every tree gives a vector a long string of bits, each the side of a random plane
on which it lies, and keeps the strings in a sorted array. Vectors that share a
long prefix with a query stand around it in that array. The search starts at the
longest prefixes and shortens them in all trees at once until it has enough
candidates, whose inner products it then computes.

The rows are dealt into blocks of a fixed size, each with its own forest, and
every query searches every block, so that no task depends on the input's size.

Long vectors have large inner products with queries from many directions. So the
longest tenth of a block is compared with every query, and only the others, whose
lengths differ less, are in the forest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopledger.sources.tables import ensure_checkpoint_dir, table_path

TREES, BITS = 28, 32
BLOCK_ROWS, QUERY_ROWS = 16_384, 4_096
#: Candidates gathered over all trees, as a share of a block and at least; a vector found in two trees counts twice.
SHARE, AT_LEAST = 0.55, 2_000
#: The share of a block, longest vectors first, that every query is compared with.
LONGEST = 0.1


def _strings(vectors: np.ndarray) -> np.ndarray:
    """One row per tree of each vector's bits, as one integer with the first bit highest."""
    planes = np.random.default_rng(11).standard_normal((vectors.shape[1], TREES * BITS)).astype(np.float32)
    weights = (np.uint64(1) << np.arange(BITS - 1, -1, -1, dtype=np.uint64)).astype(np.float64)
    return np.stack(
        [((vectors @ planes[:, t * BITS : (t + 1) * BITS]) > 0).astype(np.float64) @ weights for t in range(TREES)]
    ).astype(np.int64)


def _search(k: int, share: float) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        is_row = pc.is_null(table["query_id"])
        rows, queries = table.filter(is_row), table.filter(pc.invert(is_row))
        found: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if rows.num_rows and queries.num_rows:
            ids = rows["ids"].to_pylist()
            exact, asked = (np.array(t["vector"].combine_chunks().flatten()).reshape(t.num_rows, -1) for t in (rows, queries))
            for query_id, near, scores in _nearest(exact, asked, queries["query_id"].to_pylist()):
                best = [(-s, i) for row, s in zip(near.tolist(), scores.tolist()) for i in ids[row] if i != query_id]
                for score, vec_id in sorted(best)[:k]:
                    found["query_id"].append(query_id)
                    found["vec_id"].append(vec_id)
                    found["score"].append(-score)
        types = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
        return pa.table(found, schema=types)

    def _nearest(exact: np.ndarray, originals: np.ndarray, query_ids: list[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        norms = np.linalg.norm(exact, axis=1)
        longest, others = np.split(np.argsort(-norms, kind="stable"), [int(np.ceil(LONGEST * len(exact)))])
        asked = originals / np.linalg.norm(originals, axis=1, keepdims=True)
        scale = norms[others].max(initial=0) or 1.0
        rows = (exact / norms.max()).astype(np.float32)
        # With one more coordinate all rows have the same length, so that close directions mean large inner products.
        rest = np.sqrt(np.maximum(1 - (norms[others] / scale) ** 2, 0))
        row_strings = _strings(np.column_stack([exact[others] / scale, rest]).astype(np.float32))
        query_strings = _strings(np.column_stack([asked, np.zeros(len(asked))]).astype(np.float32))
        order = np.argsort(row_strings, axis=1, kind="stable")
        arrays = np.take_along_axis(row_strings, order, axis=1)
        enough = max(share * len(others), AT_LEAST)
        low, high = np.zeros((2, TREES, len(asked)), np.int64)
        open_ = np.arange(len(asked))
        for length in range(BITS, -1, -1):
            loose = (1 << (BITS - length)) - 1
            for t in range(TREES):
                own = query_strings[t, open_]
                low[t, open_] = np.searchsorted(arrays[t], own & ~loose, "left")
                high[t, open_] = np.searchsorted(arrays[t], own | loose, "right")
            open_ = open_[(high[:, open_] - low[:, open_]).sum(0) < enough]
            if not len(open_):
                break
        for q, query_id in enumerate(query_ids):
            is_near = np.zeros(len(rows), bool)
            for t in range(TREES):
                is_near[others[order[t, low[t, q] : high[t, q]]]] = True
            is_near[longest] = True
            near = np.flatnonzero(is_near)
            rough = rows[near] @ asked[q].astype(np.float32)
            if len(near) > k + 1:  # the rounding of 32-bit products may not decide
                near = near[rough >= np.partition(rough, -k - 1)[-k - 1] - 1e-4]
            yield query_id, near, exact[near] @ originals[q]

    return run


def nearest_vectors(vectors: DataFrame, is_query: str, k: int, share: float = SHARE) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest rows of every query.

    ``vectors`` needs ``vec_id`` (an integer) and ``embedding`` (an array of
    numbers); ``is_query`` is the SQL condition that makes a row a query. Nearness
    is the inner product, computed in double precision; ties go to the smaller
    id, and no row is its own neighbour. Fewer rows than ``k`` are all returned.
    ``share`` is how much of a block a query sees; vectors in clear clusters need less.

    NULL, empty and all-zero vectors and those with a NULL or non-finite
    component take no part, nor do rows without an id. Vectors are compared with
    those of the same length only. Rows that share an id count as one with the
    best of their scores.

    Equal vectors are indexed once, with as many of their smallest ids as a
    result can hold, so that masses of copies cost no more than one row.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    usable = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    usable = usable.where("vec_id IS NOT NULL AND exists(vector, x -> x <> 0)").where(
        "forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    )
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    rows = (
        usable.distinct()
        .withColumn("place", place)
        .where(F.col("place") <= k + 1)
        .groupBy("vector")
        .agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
        .checkpoint()
    )
    queries = usable.where(is_query).distinct().checkpoint()
    blocks = max(-(-rows.count() // BLOCK_ROWS), 1)
    parts = max(-(-queries.count() // QUERY_ROWS), 1)

    def dealt(into: int) -> Column:
        return F.pmod(F.xxhash64("vector"), F.lit(into)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    no_ids = F.lit(None).cast("array<bigint>")
    indexed = rows.select("vector", "ids", F.lit(None).cast("bigint").alias("query_id"), dealt(blocks).alias("block"), every(parts).alias("part"))
    asked = queries.select("vector", no_ids.alias("ids"), F.col("vec_id").alias("query_id"), every(blocks).alias("block"), dealt(parts).alias("part"))
    found = (
        indexed.unionByName(asked)
        .groupBy(F.size("vector").alias("dimensions"), "block", "part")
        .applyInArrow(_search(k, share), "query_id bigint, vec_id bigint, score double")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbours_of_sampled_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for every one whose id is divisible by 20."""
    return nearest_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")), "vec_id % 20 = 0", 20)
