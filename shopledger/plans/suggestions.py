"""Products that customers are likely to buy next, learned from what similar customers buy."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions.codes import is_sale
from shopledger.functions.text import with_one_spelling
from shopledger.operators.paging import number_rows
from shopledger.schemas import CODES, LedgerCodes
from shopledger.sources.tables import ensure_checkpoint_dir

SCHEMA = "customer string, rank int, product string, score double"
ROWS_PER_BLOCK = 100_000  # customers or products whose factors one task holds
LEADING = 1_024  # products that are scored for every customer
GROUPS = 256  # groups of the other products, which a customer meets only if they may hold a better one


def purchases(sales: DataFrame, codes: LedgerCodes = CODES) -> DataFrame:
    """Sale lines per customer, product and day; spellings that differ in case, outer white space or accent encoding are one name."""
    lines = sales.where(is_sale(codes.sale)).dropna(subset=["customer", "product", "doc_ts"])
    daily = lines.groupBy("customer", "product", F.to_date("doc_ts").alias("day")).agg(F.count(F.lit(1)).alias("lines"))
    return with_one_spelling(daily, "customer", "product")


def _score_leading(
    product_nos: np.ndarray, traits: np.ndarray, clusters: np.ndarray, lowest: np.ndarray, highest: np.ndarray, count: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Scores customers for the leading products, and finds the groups that may hold better ones than the ``count`` best of these."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 2_048) for b in batches for at in range(0, b.num_rows, 2_048)):
            tastes = np.array(batch["taste"].flatten(), np.float32).reshape(batch.num_rows, -1)
            scores = np.zeros((len(tastes), len(traits)), np.float32)
            for taste, trait in zip(tastes.T, traits.T):  # in this order, so that scores round as they do for the other products
                scores += np.outer(taste, trait)
            owners = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch["owned"]))
            scores[owners, np.searchsorted(product_nos, batch["owned"].flatten())] = -np.inf
            least = np.full(len(scores), -np.inf, np.float32)
            if count <= len(product_nos):
                least = np.partition(scores, -count, axis=1)[:, -count]
            best = (scores >= least[:, None]) & (scores > -np.inf)
            # No product of a group scores more than a corner of the box around the group, but for rounding.
            bounds = np.maximum(tastes, 0) @ highest.T + np.minimum(tastes, 0) @ lowest.T
            rounding = 1e-7 * traits.shape[1] * (np.abs(tastes) @ np.maximum(np.abs(lowest), np.abs(highest)).T)
            open_ = bounds + rounding >= least[:, None]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["customer_no"],
                    batch["taste"],
                    pa.array(least),
                    _lists(best, product_nos),
                    _lists(best, scores),
                    _lists(open_, clusters),
                ],
                ["customer_no", "taste", "least", "product_nos", "ratings", "groups"],
            )

    return run


def _lists(chosen: np.ndarray, values: np.ndarray) -> pa.ListArray:
    ends = np.concatenate([[0], chosen.sum(axis=1).cumsum()]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.broadcast_to(values, chosen.shape)[chosen])


def likeliest_unbought(
    tastes: DataFrame, traits: DataFrame, bought: DataFrame, count: int, leading: int = LEADING, groups: int = GROUPS
) -> DataFrame:
    """``(customer_no, product_no, rating, rank)``: each customer's ``count`` best products that aren't in ``bought``.

    A rating is the inner product of a customer's ``taste`` and a product's
    ``traits``. Every customer is compared with the ``leading`` products, those with
    the longest traits. The others are in groups of similar traits, and a customer
    meets only the groups that may hold something better, so that few customers
    meet many products. No product that belongs in the result is missed.
    """
    traits = traits.checkpoint()
    length = F.aggregate("traits", F.lit(0.0), lambda total, x: total + x * x)
    first = sorted(traits.orderBy(length.desc(), "product_no").limit(leading).collect())
    first_nos = tastes.sparkSession.createDataFrame([(r.product_no,) for r in first], "product_no int")
    size = len(first[0].traits)
    others = traits.join(F.broadcast(first_nos), "product_no", "left_anti").withColumn("vector", array_to_vector("traits"))
    boxes = []
    if not others.isEmpty():
        alike = KMeans(k=groups, initMode="random", maxIter=5, seed=1, featuresCol="vector", predictionCol="cluster").fit(others)
        others = alike.transform(others).select("cluster", "product_no", "traits").checkpoint()
        sides = [side(F.get("traits", F.lit(i))) for side in (F.min, F.max) for i in range(size)]
        corners = F.array(*sides[:size]).alias("lowest"), F.array(*sides[size:]).alias("highest")
        boxes = others.groupBy("cluster").agg(*corners).collect()
    clusters = np.array([box.cluster for box in boxes], np.int32)
    lowest, highest = (np.array([box[side] for box in boxes], np.float64).reshape(-1, size) for side in ("lowest", "highest"))

    owned = bought.join(F.broadcast(first_nos), "product_no", "left_semi").groupBy("customer_no")
    owned = owned.agg(F.collect_set("product_no").alias("owned"))
    asked = tastes.join(owned, "customer_no", "left").withColumn("owned", F.coalesce("owned", F.array().cast("array<int>")))
    leaders = np.array([r.product_no for r in first], np.int32), np.array([r.traits for r in first], np.float32)
    scored = asked.mapInArrow(
        _score_leading(*leaders, clusters, lowest, highest, count),
        "customer_no int, taste array<float>, least float, product_nos array<int>, ratings array<float>, groups array<int>",
    ).checkpoint()
    found = scored.select("customer_no", F.inline(F.arrays_zip("product_nos", "ratings"))).toDF("customer_no", "product_no", "rating")
    if boxes:
        rating = reduce(add, (F.get("taste", F.lit(i)) * F.get("traits", F.lit(i)) for i in range(size)))
        met = scored.select("customer_no", "taste", "least", F.explode("groups").alias("cluster")).join(others, "cluster")
        better = met.where(rating >= F.col("least")).select("customer_no", "product_no", rating.alias("rating"))
        found = found.union(better.join(bought, ["customer_no", "product_no"], "left_anti"))
    best_first = Window.partitionBy("customer_no").orderBy(F.desc("rating"), "product_no")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= count)


def customer_product_suggestions(
    sales: DataFrame, before: str, count: int = 10, factors: int = 8, weight: float = 1.0, codes: LedgerCodes = CODES
) -> DataFrame:
    """The ``count`` products each customer is likeliest to buy next, among those they haven't bought.

    Learns from the sales before the day ``before`` alone, by factorising the matrix
    of customers and products; ``weight`` tells how much more a purchase counts than
    its absence. Customers get fewer suggestions only if fewer products are left.
    """
    spark = sales.sparkSession
    ensure_checkpoint_dir(spark)
    bought = purchases(sales, codes).where(F.col("day") < F.lit(before).cast("date")).groupBy("customer", "product")
    bought = bought.agg(F.log1p(F.sum("lines")).cast("float").alias("strength")).checkpoint()
    if bought.isEmpty():
        return spark.createDataFrame([], SCHEMA)
    customers = number_rows(bought.select("customer").distinct(), [F.col("customer")], "customer_no")
    products = number_rows(bought.select("product").distinct(), [F.col("product")], "product_no")
    customers = customers.withColumn("customer_no", F.col("customer_no").cast("int"))
    products = products.withColumn("product_no", F.col("product_no").cast("int"))
    numbered = bought.join(customers, "customer").join(products, "product")
    numbered = numbered.select("customer_no", "product_no", "strength").checkpoint()
    als = ALS(
        rank=factors,
        implicitPrefs=True,
        alpha=weight,
        regParam=0.1,
        seed=1,
        numUserBlocks=4 + customers.count() // ROWS_PER_BLOCK,
        numItemBlocks=4 + products.count() // ROWS_PER_BLOCK,
        userCol="customer_no",
        itemCol="product_no",
        ratingCol="strength",
    )
    model = als.fit(numbered)
    tastes = model.userFactors.select(F.col("id").alias("customer_no"), F.col("features").alias("taste"))
    traits = model.itemFactors.select(F.col("id").alias("product_no"), F.col("features").alias("traits"))
    ranked = likeliest_unbought(tastes, traits, numbered, count)
    named = ranked.join(customers, "customer_no").join(products, "product_no")
    return named.select("customer", "rank", "product", F.col("rating").cast("double").alias("score"))
