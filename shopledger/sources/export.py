"""JSON-lines export of reports that keeps NULL fields.

``to_json`` and the JSON writer drop NULL fields unless told otherwise; the
export writes every field so that a reader sees ``null`` rather than a missing
key. Timestamps carry six fraction digits and decimals are written exactly, so
reading the folder back with the report's schema gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TS_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_json_lines(df: DataFrame, path: str) -> str:
    """Write ``df`` as JSON lines into a new folder; ``_SUCCESS`` marks it complete."""
    (
        df.write.mode("errorifexists")
        .option("ignoreNullFields", "false")
        .option("timestampNTZFormat", TS_NTZ_FORMAT)
        .option("encoding", "UTF-8")
        .json(path)
    )
    return path


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an exported folder back with the report's schema."""
    return (
        spark.read.schema(schema)
        .option("timestampNTZFormat", TS_NTZ_FORMAT)
        .option("encoding", "UTF-8")
        .json(path)
    )
