"""Near-duplicate documents by a chosen-path set similarity join.

Documents are sets of word shingles; two are linked when the Jaccard similarity
of their sets reaches a threshold, and documents linked through any chain form
one component, of which the one with the smallest id is kept.

1. One pass over the texts gives each document the size and a fingerprint of its
   set, one minwise token per tree and a sketch of further minwise values.
   Equal sets collapse to the smallest id, so exact copies cost nothing later.
2. In every tree, documents branch by their minwise token. A node of few
   documents is compared exhaustively by sketch; a larger node branches again
   by the next minwise value, until it is small or no value is left. Documents
   that agree in all of a tree's values are linked as they are.
3. These loose links form families. The whole texts of a family's members meet
   once, and a search over their full sets finds the exact links. It compares
   only documents that share one of their rarest shingles, as similar ones have
   to, so pages that merely share a template cost little. Very large families are
   compared block against block, so that each task stays small.

Similar documents part only if their tokens differ in every tree, so the number
of trees sets the recall: with 16 trees a pair at similarity 0.8 is missed
about once in 10**11 when one token suffices, in 10**5 when three are needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm.hashed_words import WHITE_SPACE_SPLITS, lower_ascii, mix, text_slices, word_hashes
from shopledger.operators.components import connected_components
from shopledger.sources.tables import ensure_checkpoint_dir, table_path

TREES = 16
SKETCH = 128
#: Every tree has its own share of a sketch's values to branch by.
LEVELS = SKETCH // TREES
SMALL_NODE = 256
#: Sketches of 128 values fall more than 0.2 short of a similarity of 0.8 for about one pair in 10**7.
SKETCH_MARGIN = 0.2
BLOCK_SHINGLES = 4_000_000

_FACTORS = mix(np.arange(1, SKETCH + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(column: pa.Array | pa.ChunkedArray, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, shingles, bounds)`` of consecutive texts.

    ``shingles[bounds[i]:bounds[i + 1]]`` are the distinct shingles of row
    ``first + i``, sorted, as 64-bit hashes. A text of fewer words than a shingle
    has its whole word sequence as the only one; without words it has none.
    """
    for first, data, offsets in text_slices(column):
        hashes, _, bounds = word_hashes(lower_ascii(data), offsets, WHITE_SPACE_SPLITS)
        rolled = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
        for k in range(words):
            rolled = mix(rolled + hashes[k : k + len(rolled)] * np.uint64(2 * k + 3))
        sets = []
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if end - start >= words:
                own = np.sort(rolled[start : end - words + 1])
                sets.append(own[np.append(True, own[1:] != own[:-1])])
            elif end > start:
                digest = hashlib.blake2b(hashes[start:end].tobytes(), digest_size=8).digest()
                sets.append(np.frombuffer(digest, np.uint64))
            else:
                sets.append(hashes[:0])
        ends = np.cumsum([0, *map(len, sets)])
        yield first, np.concatenate(sets) if sets else hashes[:0], ends


def _minwise(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of SKETCH minwise values for each non-empty set."""
    starts = bounds[:-1][bounds[1:] > bounds[:-1]]
    out = np.empty((SKETCH, len(starts)), np.uint64)
    if len(starts):
        for k, factor in enumerate(_FACTORS):
            np.minimum.reduceat(shingles * factor, starts, out=out[k])
    return out.T


def _describe(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, shingles, bounds in shingle_sets(batch.column("text"), words):
                sizes = np.diff(bounds)
                values = _minwise(shingles, bounds)
                tokens = mix(values[:, :TREES] + np.arange(TREES, dtype=np.uint64)).view(np.int64)
                sketches = (mix(values) >> np.uint64(56)).astype(np.uint8)
                row = np.where(sizes > 0, np.cumsum(sizes > 0) - 1, -1).tolist()
                keys = [
                    hashlib.blake2b(shingles[a:b].tobytes(), digest_size=16).digest() if b > a else None
                    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, len(sizes)),
                        pa.array(sizes, pa.int64()),
                        pa.array(keys, pa.binary()),
                        pa.array([tokens[i] if i >= 0 else None for i in row], pa.list_(pa.int64())),
                        pa.array([sketches[i].tobytes() if i >= 0 else None for i in row], pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "set_key", "tokens", "sketch"],
                )

    return run


def _compare_nodes(threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links inside the nodes of one partition, whose rows lie together by node.

    All nodes of a batch are compared at once: each row with the next row of its
    node, then with the one after, and so on. A node yields one link for each
    row that is similar to another, to the first row of their group.
    """
    needed = int(np.ceil((threshold - SKETCH_MARGIN) * SKETCH))

    def links(node: np.ndarray, ids: np.ndarray, sketch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        low, high = [], []
        at = np.arange(len(node))
        step = 0
        while True:
            step += 1
            at = at[at < len(node) - step]
            at = at[node[at] == node[at + step]]
            if not len(at):
                break
            for part in np.array_split(at, len(at) // 50_000 + 1):
                alike = part[(sketch[part] == sketch[part + step]).sum(1) >= needed]
                low.append(alike)
                high.append(alike + step)
        if not low:
            return ids[:0], ids[:0]
        a, b = np.concatenate(low), np.concatenate(high)
        label = np.arange(len(node))
        while True:
            least = np.minimum(label[a], label[b])
            new = label.copy()
            for ends in (a, b, label[a], label[b]):
                np.minimum.at(new, ends, least)
            new = new[new]
            if (new == label).all():
                break
            label = new
        linked = np.flatnonzero(label != np.arange(len(node)))
        return ids[linked], ids[label[linked]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest is not None else table
            node = table["node"].to_numpy()
            if not len(node):
                continue
            cut = int(np.flatnonzero(node != node[-1])[-1]) + 1 if (node != node[-1]).any() else 0
            rest = table.slice(cut)
            if cut:
                yield out(table.slice(0, cut))
        if rest is not None and rest.num_rows:
            yield out(rest)

    def out(table: pa.Table) -> pa.RecordBatch:
        sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, SKETCH)
        a, b = links(table["node"].to_numpy(), table["doc_id"].to_numpy(), sketch)
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return run


def _loose_links(sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``(a, b)`` that join all documents whose sketches are similar and that share a node."""
    further = F.concat(*[F.expr(f"substring(sketch, tree + {level * TREES + 1}, 1)") for level in range(1, LEVELS)])
    nodes = sets.select("doc_id", "sketch", F.posexplode("tokens").alias("tree", "node")).select("doc_id", "node", further.alias("further"))
    leaves = []
    for level in range(1, LEVELS + 1):
        sizes = nodes.groupBy("node").agg(F.count(F.lit(1)).alias("size"), F.min("doc_id").alias("least")).where("size > 1")
        nodes = nodes.join(sizes, "node").checkpoint()
        leaves.append(nodes.where(F.col("size") <= SMALL_NODE).select("doc_id", "node"))
        large = nodes.where(F.col("size") > SMALL_NODE)
        if level == LEVELS or large.isEmpty():
            break
        nodes = large.select("doc_id", F.xxhash64("node", F.substring("further", level, 1)).alias("node"), "further")
    compared = (
        reduce(DataFrame.unionByName, leaves)
        .join(sets.select("doc_id", "sketch"), "doc_id")
        .repartition("node")
        .sortWithinPartitions("node", "doc_id")
        .mapInArrow(_compare_nodes(threshold), "a bigint, b bigint")
    )
    return compared.unionByName(large.select(F.col("doc_id").alias("a"), F.col("least").alias("b"))).distinct()


class _RareShingles:
    """Finds the documents of a family that can be similar to a given one.

    Similar documents have at least ``percent`` of the larger one's shingles in
    common, so each of them has a common one among all but that many of its own,
    whatever order they are taken in. The rarest first make for the fewest meetings.
    """

    def __init__(self, sets: list[np.ndarray], percent: int) -> None:
        self.sizes = np.array([len(s) for s in sets])
        self.ends = np.cumsum(np.append(0, self.sizes))
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        _, which, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        rank = np.empty(len(counts), np.int64)
        rank[np.argsort(counts, kind="stable")] = np.arange(len(counts))
        self.shingles = rank[which]
        self.shingles = self.shingles[np.lexsort((self.shingles, owner))]
        self.n_rare = self.sizes - -(-percent * self.sizes // 100) + 1
        rare = np.arange(len(owner)) - self.ends[owner] < self.n_rare[owner]
        by_shingle = np.argsort(self.shingles[rare], kind="stable")
        self.listed, self.holder = self.shingles[rare][by_shingle], owner[rare][by_shingle]
        self.percent = percent

    @staticmethod
    def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The numbers of all ranges, one range after the other."""
        lengths = ends - starts
        return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())

    def similar(self, at: int, reached: np.ndarray) -> np.ndarray:
        """The documents similar to ``at`` that have not been ``reached``."""
        own = self.shingles[self.ends[at] : self.ends[at + 1]]
        rare = own[: self.n_rare[at]]
        places = self._ranges(np.searchsorted(self.listed, rare, "left"), np.searchsorted(self.listed, rare, "right"))
        met = np.unique(self.holder[places])
        met = met[~reached[met] & (100 * np.minimum(self.sizes[met], len(own)) >= self.percent * np.maximum(self.sizes[met], len(own)))]
        if not len(met):
            return met
        theirs = self.shingles[self._ranges(self.ends[met], self.ends[met + 1])]
        hit = own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs
        shared = np.add.reduceat(hit, np.cumsum(self.sizes[met]) - self.sizes[met], dtype=np.int64)
        return met[100 * shared >= self.percent * (self.sizes[met] + len(own) - shared)]

    def forget(self, reached: np.ndarray) -> None:
        """Take reached documents off the lists."""
        keep = ~reached[self.holder]
        self.listed, self.holder = self.listed[keep], self.holder[keep]


def _exact_links(words: int, percent: int) -> Callable[[pa.Table], pa.Table]:
    """Links of one family, found by a search from document to document.

    Each reached document is compared with those that have not been reached yet,
    so the search finds the whole component of every document.
    """

    def run(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        sets: list[np.ndarray] = []
        for _, shingles, bounds in shingle_sets(table["text"], words):
            sets += [shingles[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        family = _RareShingles(sets, percent)
        reached = family.sizes == 0
        links: list[tuple[np.ndarray, int]] = []
        since = 0
        for seed in range(len(ids)):
            front = [] if reached[seed] else [seed]
            reached[seed] = True
            while front:
                at = front.pop()
                linked = family.similar(at, reached)
                since += 1 + len(linked)
                if len(linked):
                    links.append((ids[linked], ids[at]))
                    reached[linked] = True
                    front += linked.tolist()
                if 2 * since > len(ids) - reached.sum():
                    family.forget(reached)
                    since = 0
        a = np.concatenate([x for x, _ in links]) if links else ids[:0]
        b = np.repeat([y for _, y in links], [len(x) for x, _ in links]) if links else ids[:0]
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def _family_blocks(families: DataFrame, sizes: DataFrame) -> DataFrame:
    """``(doc_id, family, one, two)``: the pairs of blocks in which a document is compared.

    A family whose sets fit into one block has the pair (0, 0) only.
    """
    members = families.join(sizes, "doc_id")
    blocks = F.ceil(F.sum("n_shingles") / F.lit(BLOCK_SHINGLES)).cast("int")
    members = members.join(members.groupBy("family").agg(blocks.alias("blocks")), "family")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("own"))
    )
    return members.withColumn("own", own).select("doc_id", "family", "own", F.explode(others).alias("other")).select(
        "doc_id", "family", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two")
    )


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    ``docs`` needs ``doc_id`` (an integer) and ``text``; other columns are
    ignored. Texts are cut at white space with A-Z lower-cased. Two documents are
    linked when ``100 * shared >= percent * united`` over their distinct shingles
    of ``words`` words. ``component_id`` is the smallest id reachable, and the
    document with that id is ``kept``.

    A NULL, empty or blank text has no shingles and is linked with nothing, as is
    a row without an id, which is kept with a NULL component. Rows that share an
    id count as one document with the links of all of them.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = "doc_id bigint, n_shingles bigint, set_key binary, tokens array<bigint>, sketch binary"
    sets = texts.mapInArrow(_describe(words), described).checkpoint()

    named = sets.where("doc_id IS NOT NULL AND set_key IS NOT NULL")
    firsts = named.groupBy("set_key").agg(
        F.min("doc_id").alias("first"), *[F.min_by(c, "doc_id").alias(c) for c in ("n_shingles", "tokens", "sketch")]
    )
    firsts = firsts.checkpoint()
    distinct = firsts.select(F.col("first").alias("doc_id"), "n_shingles", "tokens", "sketch")
    families = connected_components(_loose_links(distinct, percent / 100)).toDF("doc_id", "family")
    blocks = _family_blocks(families, distinct.select("doc_id", "n_shingles"))
    exact = (
        texts.join(blocks, "doc_id")
        .groupBy("family", "one", "two")
        .applyInArrow(_exact_links(words, percent), "a bigint, b bigint")
    )
    components = connected_components(exact).toDF("first", "component")
    of_set = firsts.select("set_key", "first").join(components, "first", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first", "doc_id"))
    return sets.select("doc_id", "n_shingles", "set_key").join(of_set, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates among all ``documents`` by shingles of four words."""
    return near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")), words=4)
