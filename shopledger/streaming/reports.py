"""Keep a grouped sales report current while ledger lines arrive as a stream.

The report counts distinct documents per (period, keys), and a document's lines
may arrive in different batches, so counts cannot simply be added batch by
batch. Each micro-batch instead:

1. reduces its lines to per-document partials per (period, keys, doc_no) and
   writes them as the batch's version of the ``partials`` folder, partitioned
   by the month of the period (a day report would otherwise make one folder
   per day and batch);
2. recomputes the report rows of the groups the batch touched from the
   partials of all batches so far, reading only the touched months;
3. writes the months it touched, with their other rows as they were, as a new
   report version. The report is the newest version of every month.

Every ``compact_every`` batches the partials of all batches so far are
re-combined per (period, keys, doc_no) into one ``compacted`` version; later
reads take the newest compaction plus the batch folders after it, so the state
read per batch stays bounded by the number of documents, not of batches.

Back-dated lines, however late, update their own period; nothing is dropped
for lateness, so no watermark is used. A replayed batch reuses the versions it
already completed, so no line is lost or counted twice after a restart.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shopledger.operators.measures import doc_partials, finish_measures, roll_up_docs
from shopledger.sources.snapshots import VersionedFolder


def _by_month(rows: DataFrame) -> DataFrame:
    """Deal rows out by month, a large month to several tasks and small ones together."""
    return rows.hint("rebalance", "_part")


def _same(a: DataFrame, b: DataFrame, columns: Sequence[str]) -> Column:
    """Equal columns; lines without a time or name form groups of their own."""
    return reduce(and_, [a[c].eqNullSafe(b[c]) for c in columns])


def _batch_function(
    spark: SparkSession,
    state_root: str,
    period: str,
    period_expr: Callable[[], Column],
    keys: Sequence[str],
    sale_codes: tuple[str, ...],
    return_codes: tuple[str, ...],
    report_schema: T.StructType,
    compact_every: int = 50,
):
    partials_store = VersionedFolder(spark, f"{state_root}/partials")
    compacted_store = VersionedFolder(spark, f"{state_root}/compacted")
    report_store = VersionedFolder(spark, f"{state_root}/report")
    group = [period, *keys]

    def history_upto(batch_id: int, schema: T.StructType) -> DataFrame:
        base = compacted_store.latest(before=batch_id + 1)
        after = base[0] if base is not None else -1
        recent = partials_store.read_upto(batch_id, after=after, schema=schema)
        if base is None:
            return recent
        old = spark.read.schema(schema).parquet(base[1])
        return old if recent is None else old.unionByName(recent)

    def run(batch: DataFrame, batch_id: int) -> None:
        if report_store.path_of(batch_id) is not None:
            return
        fresh = doc_partials(batch.withColumn(period, period_expr()), group, sale_codes, return_codes)
        fresh = fresh.withColumn("_part", F.trunc(F.col(period), "MM"))
        partials_store.write(_by_month(fresh), batch_id, partition_by=["_part"])
        this_batch = spark.read.schema(fresh.schema).parquet(partials_store.path_of(batch_id))
        before = report_store.newest_parts(before=batch_id)
        relevant = this_batch
        if before:
            touched = this_batch.select("_part", *group).distinct()
            # At most as many as the calendar has months; they prune the folders that are read.
            months = [row["_part"] for row in this_batch.select("_part").distinct().collect()]
            in_months = F.coalesce(F.col("_part").isin([m for m in months if m]), F.lit(None in months))
            history = history_upto(batch_id, fresh.schema).where(in_months)
            relevant = history.join(touched, _same(history, touched, ["_part", *group]), "left_semi")
        recomputed = finish_measures(roll_up_docs(relevant, group), group)
        recomputed = recomputed.select(*[F.col(f.name).cast(f.dataType) for f in report_schema.fields])
        names = {f"_part={m or '__HIVE_DEFAULT_PARTITION__'}" for m in months} if before else set()
        rewritten = [path for name, path in before.items() if name in names]
        if rewritten:
            old = spark.read.schema(report_schema).parquet(*rewritten)
            recomputed = recomputed.unionByName(old.join(touched, _same(old, touched, group), "left_anti"))
        report_store.write(_by_month(recomputed.withColumn("_part", F.trunc(F.col(period), "MM"))), batch_id, partition_by=["_part"])
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            merged = roll_up_docs(history_upto(batch_id, fresh.schema), ["_part", *group])
            # Sums widen decimal types; keep the partials' own types.
            merged = merged.select(*[F.col(f.name).cast(f.dataType) for f in fresh.schema.fields])
            compacted_store.write(_by_month(merged), batch_id, partition_by=["_part"])

    return run


def maintain_grouped_report(
    spark: SparkSession,
    source_path: str,
    source_schema: T.StructType,
    state_root: str,
    checkpoint: str,
    period: str,
    period_expr: Callable[[], Column],
    keys: Sequence[str],
    sale_codes: tuple[str, ...],
    return_codes: tuple[str, ...],
    report_schema: T.StructType,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
    available_now: bool = True,
    compact_every: int = 50,
) -> StreamingQuery:
    """Start the stream over the Parquet files at ``source_path``."""
    reader = spark.readStream.schema(source_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    stream = reader.parquet(source_path)
    fn = _batch_function(
        spark, state_root, period, period_expr, keys, sale_codes, return_codes, report_schema, compact_every
    )
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_report(spark: SparkSession, state_root: str, report_schema: T.StructType) -> DataFrame | None:
    """The newest complete version of every month, or None before the first batch."""
    months = VersionedFolder(spark, f"{state_root}/report").newest_parts()
    return spark.read.schema(report_schema).parquet(*months.values()) if months else None


def empty_report(spark: SparkSession, report_schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], report_schema)
