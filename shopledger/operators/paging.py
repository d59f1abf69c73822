"""Ranking, numbering and paging of report rows.

* One page of a report (:func:`page_rows`) is ``orderBy().offset().limit()``,
  which Spark runs as a top-k (``TakeOrderedAndProject``) with no global sort;
  numbers are added to the page afterwards.
* Numbering within parents (:func:`rank_within`) numbers rows globally in
  (parents, order) order and subtracts each parent's first number, so a hot
  parent is not ranked inside one task.
* Numbering a whole report (:func:`number_rows`) avoids a window with no
  partition key, which would pull every row into one task: rows are range
  partitioned and sorted by the report order, each task numbers its own rows,
  and a per-partition row count (one row per partition) gives the offsets.
* Numbering within a parent by an integer id (:func:`number_within`) splits a
  hot parent into id buckets, so no parent lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopledger.sources.tables import ensure_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def net_order(keys: Sequence[str], measure: str = "net_amount") -> list[Column]:
    """Report order: measure descending with NULL last, then keys ascending with NULL first."""
    return [F.col(measure).desc_nulls_last()] + [F.col(k).asc_nulls_first() for k in keys]


def page_rows(
    df: DataFrame,
    order: Sequence[Column],
    page: int | None = 1,
    page_size: int = 10,
    number_as: str | None = "row_num",
) -> DataFrame:
    """Rows ``(page-1)*page_size+1`` to ``page*page_size`` in ``order``.

    ``None`` means page 1; a page below 1 gives no rows; a page past the end is
    empty. ``number_as`` adds the rank of each row, continuing across pages.
    """
    page = 1 if page is None else int(page)
    if page < 1:
        top = df.limit(0)
        return top.withColumn(number_as, F.lit(None).cast("bigint")) if number_as else top
    offset = (page - 1) * page_size
    top = df.orderBy(*order).offset(offset).limit(page_size) if offset else df.orderBy(*order).limit(page_size)
    if not number_as:
        return top
    # At most page_size rows here, so one ordered window is cheap.
    return top.withColumn(number_as, (F.row_number().over(Window.orderBy(*order)) + F.lit(offset)).cast("bigint"))


def rank_within(
    df: DataFrame, parents: Sequence[str], order: Sequence[Column], number_as: str = "row_num"
) -> DataFrame:
    """Number rows from 1 within each parent group (NULL is a group), in ``order``.

    Rows are numbered globally in (parents, order) order by :func:`number_rows`,
    which range-partitions them, so a parent holding a large share of the rows
    is spread over many tasks; each parent's first number, a small aggregate,
    is then subtracted.
    """
    full_order = [F.col(p).asc_nulls_first() for p in parents] + list(order)
    numbered = number_rows(df, full_order, "_g")
    first = numbered.groupBy(*parents).agg(F.min("_g").alias("_first"))
    first = first.select(*[F.col(p).alias(f"_p_{p}") for p in parents], "_first")
    cond = None
    for p in parents:
        c = numbered[p].eqNullSafe(first[f"_p_{p}"])
        cond = c if cond is None else cond & c
    out = numbered.join(first, cond).withColumn(number_as, (F.col("_g") - F.col("_first") + 1).cast("bigint"))
    return out.drop("_g", "_first", *[f"_p_{p}" for p in parents])


def number_rows(
    df: DataFrame, order: Sequence[Column], number_as: str = "row_num", total_as: str | None = None
) -> DataFrame:
    """Number all rows 1..n in ``order`` without funnelling them through one task.

    The rows are range partitioned and sorted once and checkpointed to the
    shared checkpoint folder, so the per-partition counts and the numbered rows
    come from the very same partitions (two separate range shuffles could sample
    different bounds). Rows that tie on every order column may take their
    numbers in either order. ``total_as`` also adds n, the number of rows.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .withColumn("_pid", F.shiftright("_mid", _LOCAL_BITS))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    )
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    everything = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a small side bounded by the partition count,
    # broadcast to every task.
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        F.sum("_n").over(everything).alias("_all"),
    )
    out = ranged.join(F.broadcast(offsets), "_pid").withColumn(
        number_as, (F.col("_local") + F.col("_off") + F.lit(1)).cast("bigint")
    )
    if total_as:
        out = out.withColumn(total_as, F.col("_all").cast("bigint"))
    return out.drop("_mid", "_pid", "_local", "_off", "_all")


def number_within(
    df: DataFrame,
    parent: str,
    id_col: str,
    number_as: str = "row_num",
    bucket_width: int = 1 << 20,
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Number rows 1..k within each ``parent`` value (NULL is one value) by an integer ``id_col``.

    A window per parent would put a hot parent in one task. Rows are instead
    numbered by a window per (parent, id bucket) — a bucket holds at most
    ``bucket_width`` consecutive ids — and each bucket's offset is the running
    count of the parent's earlier buckets, from a table of one row per
    (parent, bucket). Every step is a deterministic function of the data.

    ``sums`` maps new columns to expressions that are summed over all rows of the
    parent, by way of the same buckets.
    """
    sums = sums or {}
    # As a struct the key is never NULL itself and equals one with the same NULL
    # parts, so the window and the join share one shuffle of the rows.
    bucket = F.floor(F.col(id_col) / F.lit(bucket_width)).cast("bigint")
    tagged = df.withColumn("_key", F.struct(F.col(parent).alias("parent"), bucket.alias("bucket")))
    local = tagged.withColumn("_local", F.row_number().over(Window.partitionBy("_key").orderBy(F.col(id_col).asc())))
    sizes = tagged.groupBy("_key").agg(F.count(F.lit(1)).alias("_n"), *[F.sum(of).alias(name) for name, of in sums.items()])
    whole = Window.partitionBy("_key.parent")
    earlier = whole.orderBy("_key.bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_key",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"),
        *[F.sum(name).over(whole).alias(name) for name in sums],
    )
    joined = local.join(offsets, "_key")
    return joined.withColumn(number_as, (F.col("_local") + F.col("_off")).cast("bigint")).drop("_key", "_local", "_off")


def assign_pages(df: DataFrame, page_size: int, number_col: str = "row_num", page_as: str = "page") -> DataFrame:
    """``page = ceil(row_num / page_size)``."""
    return df.withColumn(page_as, ((F.col(number_col) - 1) / F.lit(page_size)).cast("bigint") + F.lit(1).cast("bigint"))


def with_page_flags(
    df: DataFrame,
    page_size: int,
    parents: Sequence[str] = (),
    number_col: str = "row_num",
    total_col: str | None = None,
) -> DataFrame:
    """Add ``page_count`` and the ``has_prev`` / ``has_next`` flags.

    The row count comes from ``total_col`` (as added by :func:`number_rows`) or,
    with ``parents``, from the greatest number within each parent group.
    """
    if total_col:
        out = df.withColumnRenamed(total_col, "_n")
    else:
        counts = df.groupBy(*parents).agg(F.max(number_col).alias("_n"))
        out = df.join(counts, [df[p].eqNullSafe(counts[p]) for p in parents]).drop(*[counts[p] for p in parents])
    out = out.withColumn("page_count", F.ceil(F.col("_n") / F.lit(page_size)).cast("bigint")).drop("_n")
    return out.withColumn("has_prev", F.col("page") > 1).withColumn("has_next", F.col("page") < F.col("page_count"))


def page_totals(
    df: DataFrame, parents: Sequence[str], measure: str = "net_amount", page_col: str = "page"
) -> DataFrame:
    """Per (parents, page): number of rows and the measure's sum with NULL as 0."""
    return df.groupBy(*parents, page_col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.coalesce(F.col(measure), F.lit(0))).cast(T.DecimalType(38, 4)).alias(f"page_{measure}"),
    )
