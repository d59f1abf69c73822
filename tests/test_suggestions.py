"""Suggestions follow a customer's own taste and hit what they buy later."""

import datetime as dt
import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from shopledger import jobs
from shopledger.plans.suggestions import customer_product_suggestions, likeliest_unbought, purchases
from shopledger.schemas import SALES_LINES
from shopledger.sources.tables import read_table


def line(customer, product, day="2024-01-05", kind="HDBB"):
    return ("B1", day and dt.datetime.fromisoformat(day), kind, None, customer, product, None, None, None)


def test_customers_get_what_others_of_their_taste_buy(spark):
    """Made-up customers who buy either pens or paper: no customer is offered the other kind first."""
    rnd = random.Random(5)
    rows = []
    for kind in ("pen", "paper"):
        for c in range(40):
            rows += [line(f"{kind} buyer {c}", f"{kind} {p}") for p in rnd.sample(range(20), 12)]
    everything = [line("all", f"{kind} {p}") for kind in ("pen", "paper") for p in range(20)]
    odd = [line(None, "pen 1"), line("x", None), line("x", "pen 1", None), line("x", "pen 1", kind="HHTL"), line("late", "pen 1", "2024-10-01")]
    sales = spark.createDataFrame(rows + rows[:50] + everything + odd, SALES_LINES)
    found = customer_product_suggestions(sales, "2024-10-01", count=5).collect()
    bought = {(r[4], r[5]) for r in rows}
    by_customer = {}
    for r in sorted(found, key=lambda r: r.rank):
        assert (r.customer, r.product) not in bought
        assert r.product.split()[0] == r.customer.split()[0]
        by_customer.setdefault(r.customer, []).append(r)
    assert by_customer.keys() == {c for c, _ in bought}  # who has bought everything gets nothing
    for suggested in by_customer.values():
        assert [r.rank for r in suggested] == [1, 2, 3, 4, 5]
        scores = [r.score for r in suggested]
        assert scores == sorted(scores, reverse=True)


def test_products_that_few_customers_meet_are_not_missed(spark):
    """The same products as from scoring all of them, with ties, where nearly all products are in groups."""
    rnd = np.random.default_rng(3)
    tastes = rnd.integers(-8, 9, (60, 4)) / 8
    traits = rnd.integers(-8, 9, (400, 4)) / 8
    traits[200:220] = traits[:20]
    bought = rnd.random((60, 400)) < 0.1
    bought[0, :397] = True
    bought[1] = True
    bought[2, np.argsort(-np.linalg.norm(traits, axis=1))[:50]] = True
    scores = np.where(bought, -np.inf, tastes @ traits.T)
    expected = [
        (c, int(p), float(scores[c, p]), rank)
        for c in range(60)
        for rank, p in enumerate(np.argsort(-scores[c], kind="stable")[:5], 1)
        if not bought[c, p]
    ]
    found = likeliest_unbought(
        spark.createDataFrame(list(enumerate(tastes.tolist())), "customer_no int, taste array<float>"),
        spark.createDataFrame(list(enumerate(traits.tolist())), "product_no int, traits array<float>"),
        spark.createDataFrame(np.argwhere(bought).tolist(), "customer_no int, product_no int"),
        count=5,
        leading=16,
        groups=12,
    )
    assert sorted(map(tuple, found.collect()), key=lambda r: (r[0], r[3])) == expected


def test_hits_on_later_purchases(spark, sf01):
    days = purchases(read_table(spark, sf01, "sales_lines")).cache()
    before = days.where(F.col("day") < F.lit(jobs.SUGGESTIONS_DATE).cast("date")).select("customer", "product").distinct()
    after = days.where(F.col("day") >= F.lit(jobs.SUGGESTIONS_DATE).cast("date")).select("customer", "product").distinct()
    found = jobs.customer_product_suggestions(spark, sf01).cache()
    assert found.join(before, ["customer", "product"], "left_semi").isEmpty()
    assert found.select("customer").distinct().count() == before.select("customer").distinct().count() - len(bought_all(before))

    popular = before.groupBy("product").agg(F.count(F.lit(1)).alias("customers"))
    unbought = before.select("customer").distinct().crossJoin(popular).join(before, ["customer", "product"], "left_anti")
    most_popular = Window.partitionBy("customer").orderBy(F.desc("customers"), "product")
    naive = unbought.withColumn("rank", F.row_number().over(most_popular)).where("rank <= 10")
    hits, naive_hits = (df.join(after, ["customer", "product"], "left_semi").count() for df in (found, naive))
    assert 2 * hits >= naive_hits > 0


def bought_all(before):
    products = before.select("product").distinct().count()
    return before.groupBy("customer").count().where(F.col("count") == products).collect()
