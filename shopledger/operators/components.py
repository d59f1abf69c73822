"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.sources.tables import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links``; a component is named by its least node.

    ``links`` has two columns of one orderable type; rows with a NULL end are
    ignored, repeated rows and links of a node to itself do no harm. Each round
    offers every node the least label among its neighbours, passes the offer on
    to the node's current label as well, so that whole groups merge at once,
    and then replaces each label by that label's own label. A chain therefore
    settles in a number of rounds near the logarithm of its length, in whatever
    order its nodes are named, and rounds go on until no label changes.

    Labels are checkpointed each round to the shared checkpoint folder. A node
    with very many links is a hot join key on the links' side only, which
    adaptive execution splits.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = links.columns
    one_way = links.select(F.col(a).alias("node"), F.col(b).alias("other")).where("node IS NOT NULL AND other IS NOT NULL")
    both = one_way.unionByName(one_way.select(F.col("other").alias("node"), F.col("node").alias("other")))
    both = both.distinct().checkpoint()
    labels = both.groupBy("node").agg(F.min("other").alias("label")).select("node", F.least("node", "label").alias("label"))
    labels = labels.checkpoint()
    while True:
        labels = _merge_round(both, labels).checkpoint()
        if labels.where("label < before").isEmpty():
            return labels.select("node", F.col("label").alias("component"))
        labels = labels.select("node", "label")


def _merge_round(both: DataFrame, labels: DataFrame) -> DataFrame:
    """One round; ``before`` is the label a node had."""
    known = labels.select(F.col("node").alias("other"), F.col("label").alias("offer"))
    offers = both.join(known, "other").groupBy("node").agg(F.min("offer").alias("offer"))
    least = F.least("label", "offer")
    merged = (
        labels.join(offers, "node")
        .select(
            F.inline(
                F.array(
                    F.struct(F.col("node"), least.alias("label"), F.col("label").alias("before")),
                    F.struct(F.col("label").alias("node"), least.alias("label"), F.lit(None).alias("before")),
                )
            )
        )
        .groupBy("node")
        .agg(F.min("label").alias("label"), F.max("before").alias("before"))
    )
    onward = merged.select(F.col("node").alias("label"), F.col("label").alias("next"))
    return merged.join(onward, "label").select("node", F.least("label", "next").alias("label"), "before")
