"""Scans of the ledger relations with their declared schemas."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shopledger.schemas import TABLES, VAT_REQUESTS


def table_path(tables_dir: str, name: str) -> str:
    """Path of a relation stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one relation with its declared schema (no inference).

    Filters and column selections applied afterwards reach the Parquet scan, so
    a report reads only the columns and row groups it needs.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


# Request times in JSON lines: ISO date and time, fraction digits optional.
REQUEST_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


def read_vat_requests(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read VAT save requests with the fixed nested schema, from Parquet or JSON lines."""
    reader = spark.read.schema(VAT_REQUESTS)
    if fmt == "json":
        return reader.option("timestampNTZFormat", REQUEST_TIME_FORMAT).json(path)
    return reader.parquet(path)


def work_root(spark: SparkSession, name: str) -> str:
    """A new folder for a job's outputs under the cluster's shared checkpoint folder.

    The shared folder is the session's ``spark.checkpoint.dir``; a job never
    falls back to a machine-local temporary folder. Each call returns a fresh
    sub-folder, so runs never overwrite each other.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder (HDFS, S3, ...) before running this job"
        )
    return f"{base.rstrip('/')}/shopledger/{name}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder ``checkpoint()`` writes to: the session's ``spark.checkpoint.dir``.

    Raises when none is configured; a job never picks a machine-local folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder (HDFS, S3, ...) before running this job"
        )
    spark.sparkContext.setCheckpointDir(base)
    return base


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def stream_source(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str | None]:
    """Where to stream a relation from: its folder of part files, or, for a
    relation stored as one file, the tables folder filtered to that file name."""
    path = table_path(tables_dir, name)
    if is_dir(spark, path):
        return path, None
    return tables_dir, f"{name}.parquet"


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())



def complete_folders(spark: SparkSession, path: str) -> list[str]:
    """The sub-folders of ``path`` that Spark has written whole."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(mark.getPath().getParent().toString() for mark in found or ())
