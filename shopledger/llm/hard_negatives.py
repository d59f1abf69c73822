"""Hard negatives for training embeddings, found with packed R-trees.

A hard negative resembles an anchor almost as much as its true matches, but has
another label. For every anchor the most similar rows of its own label are its
positives, and for every positive the most similar rows of other labels are
wanted whose score lies in a window below the positive's.

The rows are dealt into blocks, and each block is packed into an R-tree: sorted
and cut along one coordinate after another into leaves of near rows, each with the
box around them. A box bounds what every coordinate can add to an inner product,
and so the scores of all rows inside. A search takes boxes from a queue, the most
promising first, leaves out boxes whose scores lie outside the window, and ends
when the next box can't reach the worst result so far. Results are exact.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.sources.tables import ensure_checkpoint_dir

BLOCK_ROWS, QUERY_ROWS = 16_384, 4_096
LEAF_ROWS, FAN_OUT = 128, 8
_NONE = np.iinfo(np.int64).min


def _tiles(rows: np.ndarray, at: np.ndarray, axes: np.ndarray) -> list[np.ndarray]:
    """``at`` cut into leaves by sorting along the first of ``axes``, cutting into slabs, and going on with the other axes."""
    leaves = -(-len(at) // LEAF_ROWS)
    if leaves <= 1:
        return [at]
    slabs = int(np.ceil(leaves ** (1 / len(axes))))
    slab_rows = -(-leaves // slabs) * LEAF_ROWS
    at = at[np.argsort(rows[at, axes[0]], kind="stable")]
    rest = axes[1:] if len(axes) > 1 else axes
    return [leaf for k in range(0, len(at), slab_rows) for leaf in _tiles(rows, at[k : k + slab_rows], rest)]


@dataclass(frozen=True)
class PackedTree:
    """Boxes from the leaves upward; the last one is the root.

    Box ``i`` spans ``low[i]`` to ``high[i]`` and holds the boxes ``first[i]`` to
    ``last[i] - 1``, or, for the first ``leaves`` boxes, these places of ``order``.
    """

    order: np.ndarray
    low: np.ndarray
    high: np.ndarray
    first: np.ndarray
    last: np.ndarray
    leaves: int

    @classmethod
    def of(cls, rows: np.ndarray) -> PackedTree:
        """Pack the rows of a matrix, cutting along the coordinates that vary most first."""
        tiles = _tiles(rows, np.arange(len(rows)), np.argsort(-rows.var(axis=0), kind="stable"))
        order = np.concatenate(tiles)
        cuts = np.cumsum([0, *map(len, tiles)])
        levels = [(np.minimum.reduceat(rows[order], cuts[:-1]), np.maximum.reduceat(rows[order], cuts[:-1]), cuts[:-1], cuts[1:])]
        done = 0
        while len(levels[-1][0]) > 1:
            low, high = levels[-1][:2]
            starts = np.arange(0, len(low), FAN_OUT)
            ends = np.minimum(starts + FAN_OUT, len(low))
            levels.append((np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts), done + starts, done + ends))
            done += len(low)
        return cls(order, *(np.concatenate(parts) for parts in zip(*levels)), len(tiles))

    def score_bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest inner product that each query can have with a row in each box."""
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        return up @ self.low.T + down @ self.high.T, up @ self.high.T + down @ self.low.T


def best_rows(
    tree: PackedTree, rows: np.ndarray, queries: np.ndarray, allowed: Callable[[np.ndarray, np.ndarray], np.ndarray],
    lowest: np.ndarray, highest: np.ndarray, k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """``(places, scores)`` of the ``k`` best rows for each query, best first; a missing one has place -1.

    Matrices hold whole numbers. Only scores from ``lowest`` to ``highest`` count,
    and rows that ``allowed(query places, row places)`` tells. Of equal scores the
    row that comes first in ``rows`` wins.
    """
    bits = int(len(rows)).bit_length()
    if np.linalg.norm(rows, axis=1).max() * np.linalg.norm(queries, axis=1).max() >= 2.0 ** (62 - bits):
        raise ValueError("the vectors are too long: their inner products exceed whole numbers of 64 bits")
    least, greatest = tree.score_bounds(queries)
    usable = (greatest >= lowest[:, None]) & (least <= highest[:, None])
    reach = np.where(usable, greatest, -np.inf)
    queue = np.full(reach.shape, -np.inf)
    queue[:, -1] = reach[:, -1]
    # A result is one number, the score before the place, so that comparing numbers settles ties as well.
    best = np.full((len(queries), k), _NONE)
    open_ = np.arange(len(queries))
    while len(open_):
        # Every query takes its own best box; those that took the same one go through it together.
        box = queue[open_].argmax(axis=1)
        worst = best[open_, 0]
        ahead = queue[open_, box]
        going = (ahead > -np.inf) & ((worst == _NONE) | (ahead >= worst >> bits))
        open_, box = open_[going], box[going]
        queue[open_, box] = -np.inf
        by_box = np.argsort(box, kind="stable")
        for own in np.split(by_box, np.flatnonzero(np.diff(box[by_box])) + 1):
            if not len(own):
                continue
            at, asked = box[own[0]], open_[own]
            inside = slice(tree.first[at], tree.last[at])
            if at >= tree.leaves:
                queue[asked, inside] = reach[asked, inside]
                continue
            places = tree.order[inside]
            scores = queries[asked] @ rows[places].T
            fits = (scores >= lowest[asked, None]) & (scores <= highest[asked, None]) & allowed(asked, places)
            found = np.where(fits, (scores.astype(np.int64) << bits) + (len(rows) - 1 - places), _NONE)
            better = found.max(axis=1) > best[asked, 0]
            merged = np.concatenate([best[asked[better]], found[better]], axis=1)
            merged.partition(merged.shape[1] - k, axis=1)
            best[asked[better]] = np.sort(merged[:, -k:], axis=1)
    best = best[:, ::-1]
    return np.where(best == _NONE, -1, len(rows) - 1 - (best & ((1 << bits) - 1))), best >> bits


def _search(k: int, window: tuple[int, int] | None) -> Callable[[pa.Table], pa.Table]:
    """The best ``k`` rows of a block for each query: of its own label, or with a ``window`` of other labels."""

    def run(table: pa.Table) -> pa.Table:
        is_row = pc.is_null(table["anchor_id"])
        rows, queries = table.filter(is_row), table.filter(pc.invert(is_row))
        found: dict[str, list] = {"anchor_id": [], "positive_id": [], "positive_score": [], "vec_id": [], "score": []}
        if rows.num_rows and queries.num_rows:
            ids = rows["ids"].to_pylist()
            by_id = np.argsort([i[0] for i in ids], kind="stable")
            ids = [ids[i] for i in by_id]
            own, asked = (np.array(t["vector"].combine_chunks().flatten()).reshape(t.num_rows, -1) for t in (rows, queries))
            own, labels, asked_labels = own[by_id], rows["label"].to_numpy()[by_id], queries["label"].to_numpy()
            if window:
                score = queries["positive_score"].to_numpy()
                lowest, highest = -(-window[0] * score // 100), window[1] * score // 100
            else:
                lowest, highest = np.full((2, len(asked)), np.inf) * [[-1], [1]]

            def allowed(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
                return (asked_labels[queries, None] == labels[rows]) != bool(window)

            # One more than wanted, since the anchor itself may be among them.
            places, scores = best_rows(PackedTree.of(own), own, asked, allowed, lowest, highest, k + 1)
            keys = zip(*(queries[c].to_pylist() for c in ("anchor_id", "positive_id", "positive_score")))
            for key, near, near_scores in zip(keys, places.tolist(), scores.tolist()):
                best = sorted((-s, i) for row, s in zip(near, near_scores) if row >= 0 for i in ids[row] if i != key[0])
                for score, vec_id in best[:k]:
                    for name, value in zip(found, (*key, vec_id, -score)):
                        found[name].append(value)
        return pa.table(found, schema=pa.schema([(name, pa.int64()) for name in found]))

    return run


def _best_of_all_blocks(rows: DataFrame, queries: DataFrame, k: int, window: tuple[int, int] | None) -> DataFrame:
    """``(anchor_id, positive_id, positive_score, vec_id, score, rank)`` for the queries, over all rows."""
    queries = queries.checkpoint()
    blocks = max(-(-rows.count() // BLOCK_ROWS), 1)
    parts = max(-(-queries.count() // QUERY_ROWS), 1)

    def dealt(into: int) -> Column:
        return F.pmod(F.xxhash64("vector", "label"), F.lit(into)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    indexed = rows.select("vector", "label", "ids", dealt(blocks).alias("block"), every(parts).alias("part"))
    asked = queries.select("*", every(blocks).alias("block"), F.pmod(F.xxhash64("anchor_id", "positive_id"), F.lit(parts)).cast("int").alias("part"))
    found = (
        indexed.unionByName(asked, allowMissingColumns=True)
        .groupBy(F.size("vector").alias("dimensions"), "block", "part")
        .applyInArrow(_search(k, window), "anchor_id bigint, positive_id bigint, positive_score bigint, vec_id bigint, score bigint")
    )
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95), scale: int = 256
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``vectors`` needs ``vec_id`` (an integer), ``label`` (an integer) and
    ``embedding`` (an array of numbers); ``is_anchor`` is the SQL condition on
    ``vec_id`` that makes a row an anchor. Components are multiplied by ``scale``
    and rounded down, so scores are whole numbers that every machine computes alike.

    An anchor's positives are the ``positives`` other rows of its label with the
    highest inner products; ties go to the smaller id. For each of them, the
    ``negatives`` best rows of other labels are returned whose score is at least
    ``window[0]`` and at most ``window[1]`` percent of the positive's. Where fewer
    exist, all are returned; a positive without any gives no row.

    Rows without an id or label take no part, nor do those whose vector is NULL or
    holds a NULL or non-finite component. Vectors are compared with those of the
    same length only. Of rows that share an id, the greatest by label and vector
    counts. Equal vectors of one label are searched once, with as many of their
    smallest ids as a result can hold.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * F.lit(float(scale))).cast("double"))
    usable = (
        vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND size(embedding) > 0")
        .where("forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.max(F.struct(F.col("label").cast("bigint").alias("label"), whole.alias("vector"))).alias("row"))
        .select("vec_id", "row.*")
        .checkpoint()
    )
    place = F.row_number().over(Window.partitionBy("vector", "label").orderBy("vec_id"))
    rows = (
        usable.withColumn("place", place)
        .where(F.col("place") <= max(positives, negatives) + 1)
        .groupBy("vector", "label")
        .agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
        .checkpoint()
    )
    none = F.lit(None).cast("bigint")
    anchors = usable.where(is_anchor).withColumnRenamed("vec_id", "anchor_id")
    near = _best_of_all_blocks(rows, anchors.select("*", none.alias("positive_id"), none.alias("positive_score")), positives, None)
    pairs = near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    found = _best_of_all_blocks(rows, anchors.join(pairs, "anchor_id"), negatives, window)
    return found.select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
