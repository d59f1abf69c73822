"""Keep a list of documents whose VAT invoice is overdue while documents and saves arrive as streams.

A document is overdue if its invoice was not issued within some days, so all that
counts is its earliest time and the earliest time its invoice was issued. Each of the
two streams reduces a micro-batch to the earliest time per document and adds that to
a log. The earliest of all logged times is right however the streams are split, which
of them is ahead, how late a line arrives, and whether a batch is logged twice after
a restart. So neither stream needs a watermark or state of its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shopledger.functions.codes import is_sale
from shopledger.schemas import CODES, TAX_LINES, VAT_STATUS_CHANGES, LedgerCodes
from shopledger.sources.snapshots import VersionedFolder

EARLIEST = T.StructType(
    [T.StructField("customer", T.StringType()), T.StructField("doc_no", T.StringType()), T.StructField("at", T.TimestampNTZType())]
)


def document_times(lines: DataFrame, codes: LedgerCodes = CODES) -> DataFrame:
    """When the documents of wholesale lines were made."""
    return lines.where(is_sale(codes.vat_sale)).select("customer", "doc_no", F.col("doc_ts").alias("at"))


def issue_times(changes: DataFrame, codes: LedgerCodes = CODES) -> DataFrame:
    """When VAT invoices were issued."""
    return changes.where(F.col("status") == codes.issued).select("customer", "doc_no", F.col("saved_at").alias("at"))


def earliest(times: DataFrame) -> DataFrame:
    """The earliest time of each document; rows without a customer, document number or time name none."""
    return times.dropna().groupBy("customer", "doc_no").agg(F.min("at").alias("at"))


def log_earliest(
    spark: SparkSession, source: tuple[str, str | None], schema: T.StructType, times: Callable[[DataFrame], DataFrame],
    log: str, checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Start a stream that adds the earliest ``times`` per document of every batch to the folder ``log``.

    ``source`` is the folder to read and, if not all of its files count, a pattern for their names.
    """
    reader = spark.readStream.schema(schema)
    path, pattern = source
    for option, value in (("maxFilesPerTrigger", max_files_per_trigger), ("pathGlobFilter", pattern)):
        if value:
            reader = reader.option(option, value)
    batches = VersionedFolder(spark, log)

    def add(batch: DataFrame, number: int) -> None:
        batches.write(earliest(batch), number)

    writer = times(reader.parquet(path)).writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def overdue_invoices(spark: SparkSession, documents_log: str, issues_log: str, as_of: str, days: int = 10) -> DataFrame:
    """Documents due before ``as_of`` whose invoice was issued later than ``days`` days after them, or not yet."""

    def logged(folder: str) -> DataFrame:
        return earliest(VersionedFolder(spark, folder).read_all(EARLIEST))

    documents = logged(documents_log).withColumnRenamed("at", "doc_ts")
    issues = logged(issues_log).withColumnRenamed("at", "issued_at")
    due_at = F.col("doc_ts") + F.expr(f"make_dt_interval({days})")
    due = documents.withColumn("due_at", due_at).where(F.col("due_at") < F.lit(as_of).cast("timestamp_ntz"))
    late = F.col("issued_at").isNull() | (F.col("issued_at") > F.col("due_at"))
    return due.join(issues, ["customer", "doc_no"], "left").where(late).select("customer", "doc_no", "doc_ts", "due_at", "issued_at")


def maintain_overdue_invoices(
    spark: SparkSession, documents: tuple[str, str | None], changes: tuple[str, str | None], root: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> list[StreamingQuery]:
    """Start both streams, with their logs and progress under ``root``."""
    streams = (("documents", documents, TAX_LINES, document_times), ("issues", changes, VAT_STATUS_CHANGES, issue_times))
    return [
        log_earliest(spark, source, schema, times, f"{root}/{name}", f"{root}/progress/{name}", max_files_per_trigger, available_now)
        for name, source, schema, times in streams
    ]
