"""Text quality from a logistic regression over hashed word n-grams.

The model is trained with follow-the-regularised-leader updates, which keep most
weights at exactly 0, on a bounded sample of labelled documents. A document is a
sparse vector of how often it has each word and each pair of words, scaled to
length 1; its score is the logistic function of the dot product with the weights.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm.hashed_words import mix, text_slices, word_hashes
from shopledger.sources.tables import table_path

BUCKET_BITS = 18
#: Labelled documents the model is trained on, at most; more changed nothing in held-out accuracy.
TRAINING_ROWS = 6_000
KEEP_FROM = 0.3

#: Letters, digits and all characters beyond ASCII form words; other visible characters form words of their own.
_CLASSES = np.full(256, 1, np.uint8)
_CLASSES[:128] = 2
for _first, _last in ("09", "AZ", "az"):
    _CLASSES[ord(_first) : ord(_last) + 1] = 1
_CLASSES[[0x20, *range(0x09, 0x0E)]] = 0
_SAME_AGAIN = np.uint64(1)


@dataclass(frozen=True)
class QualityModel:
    """Weights by bucket, in one array of ``2 ** BUCKET_BITS`` numbers, and the bias."""

    weights: np.ndarray
    bias: float


def held_out(doc_id: Column) -> Column:
    """One document in five, by its id, is never trained on, and neither is one without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def _features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(buckets, values)`` of every text.

    A word that repeats the one before it becomes one fixed word, so that
    stuttering texts look alike whatever they repeat.
    """
    for _, data, offsets in text_slices(column):
        hashes, _, bounds = word_hashes(data, offsets, _CLASSES)
        words = hashes.copy()
        again = np.append(False, hashes[1:] == hashes[:-1])[: len(hashes)]
        again[bounds[:-1][bounds[:-1] < len(hashes)]] = False  # a text's first word repeats nothing
        words[again] = _SAME_AGAIN
        pairs = mix(hashes[:-1] * np.uint64(3) + words[1:]) if len(words) else words
        shift = np.uint64(64 - BUCKET_BITS)
        singles, pairs = (words >> shift).astype(np.int32), (pairs >> shift).astype(np.int32)
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            own = np.sort(np.concatenate([singles[start:end], pairs[start : max(end - 1, start)]]))
            first = np.flatnonzero(np.append(True, own[1:] != own[:-1])) if len(own) else np.zeros(0, np.int64)
            counts = np.diff(np.append(first, len(own))).astype(np.float64)
            yield own[first], counts / max(np.sqrt(counts @ counts), 1.0)


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = list(_features(batch.column("text")))
        buckets = pa.array([b for b, _ in found], pa.list_(pa.int32()))
        values = pa.array([v for _, v in found], pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("good"), buckets, values], ["doc_id", "good", "buckets", "values"]
        )


def _fit(passes: int, alpha: float, beta: float, l1: float, l2: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for b in batches for r in zip(*(b.column(c) for c in ("doc_id", "good", "buckets", "values")))]
        rows.sort(key=lambda r: (r[0].as_py(), r[1].as_py()))
        seen = [(r[2].values.to_numpy(), r[3].values.to_numpy(), r[1].as_py()) for r in rows]
        z, n = np.zeros((1 << BUCKET_BITS) + 1), np.zeros((1 << BUCKET_BITS) + 1)

        def weights(at: np.ndarray | slice) -> np.ndarray:
            pull = np.sign(z[at]) * l1 - z[at]
            return np.where(np.abs(z[at]) > l1, pull / ((beta + np.sqrt(n[at])) / alpha + l2), 0.0)

        order = np.random.default_rng(7)
        for _ in range(passes):
            for k in order.permutation(len(seen)):
                buckets, values, good = seen[k]
                at, x = np.append(buckets, 1 << BUCKET_BITS), np.append(values, 0.1)  # the last is the bias
                w = weights(at)
                slope = (_logistic(w @ x) - good) * x
                z[at] += slope - (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / alpha * w
                n[at] += slope**2
        w = weights(slice(None))
        used = np.flatnonzero(w)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(w[used])], ["bucket", "weight"])

    return run


def _logistic(x: float | np.ndarray) -> float | np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def train_quality_model(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit a model to at most ``rows`` labelled documents that are not held out.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``quality`` (1 good, 0 bad; rows with NULL are ignored). The sample is taken
    by a hash of the id, so it is the same in every run. Without labelled
    documents every text scores 0.5.
    """
    usable = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").where(~held_out(F.col("doc_id")))
    sample = usable.select("doc_id", F.col("quality").cast("double").alias("good")).orderBy(F.xxhash64("doc_id"), "good").limit(rows)
    # The sample has at most `rows` rows of two numbers, whatever the input, and only its model reaches the driver.
    vectors = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select(F.col("doc_id").cast("bigint").alias("doc_id"), "good", F.col("text").cast("string").alias("text"))
        .mapInArrow(_vectors, "doc_id bigint, good double, buckets array<int>, values array<double>")
    )
    fit = _fit(passes=5, alpha=2.0, beta=1.0, l1=0.02, l2=0.01)
    found = vectors.repartition(1).mapInArrow(fit, "bucket bigint, weight double").toPandas()
    weights = np.zeros((1 << BUCKET_BITS) + 1)
    weights[found["bucket"].to_numpy(np.int64)] = found["weight"].to_numpy()
    return QualityModel(weights[:-1], float(weights[-1]) * 0.1)


def quality_score(spark: SparkSession, model: QualityModel) -> Callable[[Column], Column]:
    """A function from a text column to its score between 0 and 1; a NULL text scores as an empty one."""
    shared = spark.sparkContext.broadcast(model)  # 2 MB at any input size

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        model = shared.value
        return pa.array([_logistic(model.weights[b] @ v + model.bias) for b, v in _features(text)], pa.float64())

    return score


def documents_by_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, learnt from the labelled documents that are not held out."""
    docs, labels = (spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "labels"))
    score = quality_score(spark, train_quality_model(docs, labels))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))
