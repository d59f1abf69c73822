"""As-of matching: for each row, the latest earlier row with the same keys.

A window per key would put a busy key in one task. Rows are instead range
partitioned by key and time, so a busy key spans many partitions. Each partition
finds matches among its own rows; what its first key brings along from earlier
partitions is one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.sources.tables import ensure_checkpoint_dir


def match_latest(rows: DataFrame, keys: Sequence[str], time: str, offer: str, match_as: str) -> DataFrame:
    """Add to every row the greatest ``offer`` of its keys at or before its ``time``.

    ``offer`` is a struct that begins with the row's ``time``, or NULL on rows
    that only look for a match. NULL keys are equal here and a NULL time comes
    before all others, so leave out offers that must not match.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    # At one time, offers come before the rows that look for them.
    order = [time, F.col(offer).isNull(), offer]
    ranged = (
        rows.repartitionByRange(*keys, *order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_key", F.struct(*keys))
        .checkpoint()
    )
    # In a partition only the first key can have earlier rows elsewhere, and there it is the last key.
    edges = ranged.groupBy("_part").agg(F.min("_key").alias("_first"), F.max(F.struct("_key", offer)).alias("_last"))
    by_part = Window.orderBy("_part")
    so_far = F.max(f"_last.{offer}").over(Window.partitionBy("_last._key").orderBy("_part"))
    before = edges.withColumn("_so_far", F.struct(F.col("_last._key").alias("key"), so_far.alias("offer")))
    before = before.select("_part", "_first", F.lag("_so_far").over(by_part).alias("_before"))
    before = before.where(F.col("_before.key").eqNullSafe(F.col("_first")))
    brought = before.select("_part", F.col("_first").alias("_key"), F.col("_before.offer").alias("_brought"))
    own = F.max(offer).over(
        Window.partitionBy("_part", "_key").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # One row per partition at most, whatever the data.
    matched = ranged.withColumn("_own", own).join(F.broadcast(brought), ["_part", "_key"], "left")
    return matched.select(*rows.columns, F.coalesce("_own", "_brought").alias(match_as))
