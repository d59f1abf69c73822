"""Keep the VAT status current while save requests arrive as a stream.

Two streaming queries read the request files with the fixed nested schema:

* **status**: each micro-batch is reduced to the latest command per document and
  added to the saves in the status store. The status follows from all saves there,
  also those of other jobs, and is written as a complete snapshot named by the
  batch. The latest request wins whichever batch or job brought it, so a
  late-arriving older request never overrides a newer one.
* **rejects**: commands with a NULL customer or document number are appended
  to a Parquet sink, which is exactly-once through its own checkpoint.

Saving a batch twice changes nothing, so one that is repeated after a restart does
no harm. No watermark is used: no request is dropped for lateness.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shopledger.plans.status import apply_saves, command_rejects, explode_requests, latest_commands
from shopledger.schemas import VAT_REQUESTS, VAT_STATUS
from shopledger.sources.snapshots import VersionedFolder
from shopledger.sources.status_store import StatusStore
from shopledger.sources.tables import REQUEST_TIME_FORMAT


@dataclass
class VatStatusStreams:
    """The two running queries of the status upkeep."""

    status: StreamingQuery
    rejects: StreamingQuery

    def awaitTermination(self) -> None:
        self.status.awaitTermination()
        self.rejects.awaitTermination()

    def stop(self) -> None:
        self.status.stop()
        self.rejects.stop()


def save_batch(spark: SparkSession, base_status: DataFrame, store: StatusStore, state_root: str):
    """The function run on every micro-batch of commands."""
    snapshots = VersionedFolder(spark, f"{state_root}/status")

    def run(commands: DataFrame, batch_id: int) -> None:
        if snapshots.path_of(batch_id) is None:
            store.save(latest_commands(commands))
            snapshots.write(apply_saves(base_status, store.saves()), batch_id)

    return run


def maintain_vat_status(
    spark: SparkSession,
    requests_path: str,
    base_status: DataFrame,
    state_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
    fmt: str = "parquet",
    available_now: bool = True,
    store: StatusStore | None = None,
) -> VatStatusStreams:
    """Start the status and rejects queries over the request files at ``requests_path``.

    ``available_now`` processes what is there (in batches of
    ``max_files_per_trigger`` files) and stops; otherwise the queries keep
    running. Saves go to the ``store``, which other jobs may save to as well, or else
    to one under ``state_root``. ``base_status`` is the status before all saves there.
    """

    def source() -> DataFrame:
        reader = spark.readStream.schema(VAT_REQUESTS)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if file_glob:
            reader = reader.option("pathGlobFilter", file_glob)
        if fmt == "json":
            reader = reader.option("timestampNTZFormat", REQUEST_TIME_FORMAT)
        return reader.format(fmt).load(requests_path)

    def trigger(writer):
        return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")

    save = save_batch(spark, base_status, store or StatusStore(spark, state_root), state_root)
    status_writer = (
        explode_requests(source(), dedupe=False)
        .writeStream.foreachBatch(save)
        .option("checkpointLocation", f"{checkpoint}/status")
    )
    rejects = command_rejects(explode_requests(source(), dedupe=False)).dropDuplicates(["request_id", "pos"])
    rejects_writer = (
        rejects.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{state_root}/rejects")
        .option("checkpointLocation", f"{checkpoint}/rejects")
    )
    return VatStatusStreams(status=trigger(status_writer).start(), rejects=trigger(rejects_writer).start())


def current_snapshot(spark: SparkSession, state_root: str) -> DataFrame | None:
    """The snapshot of the newest batch, or None before the first one."""
    return VersionedFolder(spark, f"{state_root}/status").read(VAT_STATUS)


def rejected_commands(spark: SparkSession, state_root: str) -> DataFrame:
    """Every rejected command written so far (the sink's committed files)."""
    return spark.read.parquet(f"{state_root}/rejects")
