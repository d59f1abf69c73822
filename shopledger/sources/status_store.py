"""VAT status saves of all jobs in one shared folder.

Every batch of saves is a Parquet folder of its own, which no other job touches.
The current status follows from the ``vat_status`` table and all complete folders
together, so jobs may save at the same time, in any order and more than once
without undoing each other.

A deployment names the folder in the session setting
``spark.shopledger.vat_status_store``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shopledger.sources.tables import complete_folders

STORE_SETTING = "spark.shopledger.vat_status_store"
SAVES = T.StructType(
    [
        T.StructField("customer", T.StringType()),
        T.StructField("doc_no", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("checked", T.BooleanType()),
    ]
)


class StatusStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def save(self, saves: DataFrame) -> None:
        """Add a batch of saves, one row per document at best; it counts once it is written whole."""
        saves.select(*SAVES.names).write.parquet(f"{self.root}/saves/{uuid.uuid4().hex}")

    def saves(self) -> DataFrame:
        """The saves of all complete batches so far."""
        folders = complete_folders(self.spark, f"{self.root}/saves")
        return self.spark.read.schema(SAVES).parquet(*folders) if folders else self.spark.createDataFrame([], SAVES)

    def write_snapshot(self, status: DataFrame) -> str:
        """Write a whole status table to a new folder, numbered after those there are, and return its path."""
        number = len(complete_folders(self.spark, f"{self.root}/snapshots")) + 1
        path = f"{self.root}/snapshots/v={number:012d}-{uuid.uuid4().hex[:12]}"
        status.write.parquet(path)
        return path


def status_store(spark: SparkSession) -> StatusStore | None:
    """The store that all jobs of the session share, or None if the session names none."""
    root = spark.conf.get(STORE_SETTING, None)
    return StatusStore(spark, root) if root else None
