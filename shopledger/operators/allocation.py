"""First-in-first-out allocation: match every demanded unit to the oldest unit left.

Give the units of a key numbers in the order in which they come in. Then each
supply is an interval of these numbers, and so is what each demand takes: it goes on
where the last one stopped, but never past the units that have come in by then. Both
ends follow from running sums and a running minimum. Where two intervals overlap, the
demand takes from the supply.

Running values are computed within a day and carried over from earlier days by a
small table, and overlaps are found by as-of matching, so that a busy key is spread
over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.operators.as_of import match_latest
from shopledger.sources.tables import ensure_checkpoint_dir


def _taken_intervals(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with the numbers of their first unit (from 0) and the one behind their last, as ``_from`` and ``_to``."""
    supplied = F.when(F.col("_supply"), F.col("_quantity")).otherwise(F.lit(0))
    wanted = F.when(F.col("_supply"), F.lit(0)).otherwise(F.col("_quantity"))
    # At one time, supplies come first, so that a demand finds all that is there by then.
    day = Window.partitionBy("_key", "_day").orderBy("_time", F.col("_supply").desc(), *order)
    so_far, before = day.rowsBetween(Window.unboundedPreceding, 0), day.rowsBetween(Window.unboundedPreceding, -1)
    local = (
        rows.withColumn("_day", F.to_date("_time"))
        .withColumn("_in", F.sum(supplied).over(so_far))
        .withColumn("_out", F.sum(wanted).over(so_far))
        .withColumn("_left", F.when(~F.col("_supply"), F.col("_in") - F.col("_out")))
        .withColumn("_least", F.min("_left").over(so_far))
        .withColumn("_least_before", F.min("_left").over(before))
    )
    days = local.groupBy("_key", "_day").agg(F.sum(supplied).alias("_day_in"), F.sum(wanted).alias("_day_out"), F.min("_left").alias("_day_least"))
    earlier = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0)
    carried = days.select(
        "_key",
        "_day",
        F.coalesce(F.sum("_day_in").over(earlier), zero).alias("_in_0"),
        F.coalesce(F.sum("_day_out").over(earlier), zero).alias("_out_0"),
        "_day_least",
    )
    # What was left at the worst moment; below 0, that many units were asked for in vain so far.
    least = F.min(F.col("_in_0") - F.col("_out_0") + F.col("_day_least")).over(earlier)
    carried = carried.select("_key", "_day", "_in_0", "_out_0", F.least(least, zero).alias("_least_0"))
    joined = local.join(carried, ["_key", "_day"])

    def taken(asked_for: Column, least: Column) -> Column:
        return F.col("_out_0") + asked_for + F.least(F.col("_least_0"), F.col("_in_0") - F.col("_out_0") + least)

    start = F.when(F.col("_supply"), F.col("_in_0") + F.col("_in") - F.col("_quantity"))
    end = F.when(F.col("_supply"), F.col("_in_0") + F.col("_in"))
    return joined.select(
        *rows.columns,
        F.coalesce(start, taken(F.col("_out") - F.col("_quantity"), F.col("_least_before"))).alias("_from"),
        F.coalesce(end, taken(F.col("_out"), F.col("_least"))).alias("_to"),
    )


def allocate_oldest_first(
    rows: DataFrame, keys: Sequence[str], is_supply: str, time: str, order: Sequence[str], quantity: str, values: Sequence[str]
) -> DataFrame:
    """``(demand, supply, quantity)``: the units that each demand takes from each supply of its keys.

    ``is_supply`` names a boolean column that tells supplies from demands. Within
    the ``keys``, which may not be NULL, rows go by ``time`` and then ``order``,
    NULLs first. A demand takes from supplies at or before its own time, beginning
    with the first that has units left. ``demand`` and ``supply`` are structs of
    ``values``. Units that find no supply give one more row for the demand, with a
    NULL ``supply``. Quantities have to be above 0.
    """
    named = rows.select(
        F.struct(*keys).alias("_key"),
        F.col(is_supply).alias("_supply"),
        F.col(time).alias("_time"),
        F.col(quantity).alias("_quantity"),
        F.struct(*values).alias("_row"),
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
    )
    ensure_checkpoint_dir(rows.sparkSession)
    wanted_keys = named.where("NOT _supply").select("_key").distinct()
    # What follows reads these rows several times, and they are few where few keys have demands.
    wanted = named.join(wanted_keys, "_key", "left_semi").checkpoint()
    taken = _taken_intervals(wanted, [f"_o{i}" for i in range(len(order))])
    taken = taken.select("_key", "_supply", "_quantity", "_row", "_from", "_to").checkpoint()

    # Every overlap begins where one of its two intervals begins. If both begin at one unit, the demand stands for it.
    begins = taken.where("_to > _from").withColumn("_at", F.struct(F.col("_from").alias("unit"), (~F.col("_supply")).alias("demand")))
    offer = F.struct("_at", "_to", "_row")
    offers = begins.select(
        "_key", "_at", F.when(F.col("_supply"), offer).alias("_supplied"), F.when(~F.col("_supply"), offer).alias("_demanded")
    )
    matched = match_latest(offers, ["_key"], "_at", "_supplied", "_from_supply")
    matched = match_latest(matched, ["_key"], "_at", "_demanded", "_by_demand")
    matched = matched.where("_from_supply IS NOT NULL AND _by_demand IS NOT NULL")
    overlap = F.least("_from_supply._to", "_by_demand._to") - F.col("_at.unit")
    met = matched.select(F.col("_by_demand._row").alias("demand"), F.col("_from_supply._row").alias("supply"), overlap.alias("quantity"))
    in_vain = taken.where("NOT _supply").select(
        F.col("_row").alias("demand"), F.lit(None).alias("supply"), (F.col("_quantity") - F.col("_to") + F.col("_from")).alias("quantity")
    )
    return met.unionByName(in_vain).where("quantity > 0")
