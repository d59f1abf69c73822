"""What each quality filter removes, alone and after others.

Filters overlap, so what one removes depends on those that ran before it. Every
filter's failing ids are stored as a table of their own. Semi and anti joins with
these tables split the documents, filter by filter, into those it removes and
those that survive it. What is left of any order of filters at any step, and what
the next one removes, are sums over these groups, so that all orders together need
no more joins than one.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.sources.tables import ensure_checkpoint_dir, table_path, work_root


def split_by_failures(docs: DataFrame, failing: Mapping[str, DataFrame]) -> DataFrame:
    """``docs`` with the column ``fails``: bit k is set where the k-th table of ``failing`` holds the ``doc_id``."""
    ensure_checkpoint_dir(docs.sparkSession)
    groups = docs.withColumn("fails", F.lit(0))
    for bit, ids in enumerate(failing.values()):
        removed = groups.join(ids, "doc_id", "left_semi").withColumn("fails", F.col("fails") + F.lit(1 << bit))
        # Both joins read all groups, so without a cut the plan would double with every filter.
        groups = removed.unionByName(groups.join(ids, "doc_id", "left_anti")).checkpoint()
    return groups


def _steps(names: list[str]) -> Column:
    """Every step of every order of the filters, with its own bit and those of the filters before it."""
    steps = []
    for order in permutations(range(len(names))):
        before = 0
        for step, bit in enumerate(order, 1):
            steps.append({"filter_order": "".join(names[b] for b in order), "step": step, "own": 1 << bit, "before": before})
            before |= 1 << bit
    schema = "array<struct<filter_order: string, step: int, own: int, before: int>>"
    return F.inline(F.from_json(F.lit(json.dumps(steps)), schema))


def audit_filters(docs: DataFrame, failing: Mapping[str, DataFrame]) -> DataFrame:
    """Counts of documents for every step of every order in which filters can run.

    ``docs`` has one row ``(doc_id, part, good, toxic)`` for each document;
    ``good`` and ``toxic`` are booleans, NULL counts as false. ``failing`` gives
    each filter's table of failing ``doc_id`` by a short name; repeated ids and
    ids that ``docs`` lacks do no harm. A row without an id fails no filter.

    Returns for each ``part``, ``filter_order`` (the names joined) and ``step``
    (from 1):

    - ``kept``: documents left after this step
    - ``removed``: documents that this step removes
    - ``redundant``: documents that fail its filter but were removed before
    - ``unique_fails``: documents that fail its filter and no other
    - ``good_lost``, ``toxic_lost``: good and toxic documents among the removed
    - ``shapley``: what its filter removes, summed over all orders

    A part without documents gives no rows. The rows grow with the factorial of
    the number of filters.
    """
    own, before, fails = F.col("own"), F.col("before"), F.col("fails")
    groups = split_by_failures(docs.select("doc_id", "part", "good", "toxic"), failing)
    groups = groups.groupBy("part", "fails").agg(
        F.count(F.lit(1)).alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    steps = groups.select("*", _steps(list(failing)))
    fails_here, gone = fails.bitwiseAND(own) != 0, fails.bitwiseAND(before) != 0

    def total(where: Column, of: str = "documents") -> Column:
        return F.sum(F.when(where, F.col(of)).otherwise(F.lit(0)))

    counted = steps.groupBy("part", "filter_order", "step", "own").agg(
        total(~fails_here & ~gone).alias("kept"),
        total(fails_here & ~gone).alias("removed"),
        total(fails_here & gone).alias("redundant"),
        total(fails == own).alias("unique_fails"),
        total(fails_here & ~gone, "good").alias("good_lost"),
        total(fails_here & ~gone, "toxic").alias("toxic_lost"),
    )
    over_orders = counted.groupBy("part", "own").agg(F.sum("removed").alias("shapley"))
    joined = counted.join(over_orders.withColumnRenamed("part", "of"), F.col("part").eqNullSafe(F.col("of")) & (counted.own == over_orders.own))
    return joined.select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def _failures(text: Column) -> dict[str, Column]:
    """The conditions under which a text fails a filter by itself."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.char_length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def audit_text_filters(docs: DataFrame, labels: DataFrame, folder: str) -> DataFrame:
    """:func:`audit_filters` for five filters on the texts of ``docs``, by source.

    A document fails A with under 200 words, B when under half of its words are
    distinct, C when over 2 % of its characters are capital letters A-Z, D when it
    has one of ``#$%&*|``, and E when its text equals that of a smaller ``doc_id``.
    A NULL text is an empty one.

    ``docs`` needs ``doc_id``, ``source`` and ``text``, ``labels`` needs
    ``doc_id``, ``quality`` and ``toxic``, where 1 marks good and toxic documents.
    A NULL source is the part named by an empty string. Rows that share an id count
    each, and fail what any of them fails.

    The texts are read once; the failing ids stay in the new ``folder``, one table
    for each filter.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    alone = _failures(text)
    checked = docs.select("doc_id", "source", F.sha2(text, 256).alias("digest"), *[c.alias(name) for name, c in alone.items()])
    checked.write.parquet(f"{folder}/checked")
    checked = spark.read.schema(checked.schema).parquet(f"{folder}/checked")

    failing = {name: checked.where(name).select("doc_id") for name in alone}
    first = checked.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    failing["E"] = checked.select("doc_id").join(first, "doc_id", "left_anti").where("doc_id IS NOT NULL")
    for name, ids in failing.items():
        ids.write.parquet(f"{folder}/failing_{name}")
        failing[name] = spark.read.schema(ids.schema).parquet(f"{folder}/failing_{name}")

    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    part = F.coalesce("source", F.lit("")).alias("part")
    return audit_filters(checked.join(marks, "doc_id", "left").select("doc_id", part, "good", "toxic"), failing)


def text_filters_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from every source, in every order they can run in."""
    docs, labels = (spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "labels"))
    return audit_text_filters(docs, labels, work_root(spark, "filter_audit"))
