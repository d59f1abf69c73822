"""The mean price is rounded half up to 8 places exactly once."""

from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from shopledger.operators.measures import rounded_mean


@pytest.mark.parametrize(
    ("total", "count"),
    [("0.0005", 100_001), ("0.0005", 99_999), ("0.0005", 100_000), ("-0.0005", 100_000), ("10.0000", 3), ("20.0000", 3), ("0.0000", 7)],
)
def test_equals_exact_arithmetic(spark, total, count):
    row = spark.range(1).select(rounded_mean(F.lit(total).cast("decimal(29,4)"), F.lit(count).cast("bigint")).alias("mean")).first()
    exact = (Decimal(total) / count).quantize(Decimal("0.00000001"), ROUND_HALF_UP)
    assert row["mean"] == exact


def test_no_prices_have_no_mean(spark):
    row = spark.range(1).select(rounded_mean(F.lit(None).cast("decimal(29,4)"), F.lit(0).cast("bigint")).alias("mean")).first()
    assert row["mean"] is None


def test_database_times_are_read_without_a_zone():
    from shopledger.sources.jdbc import scan_options

    assert scan_options("jdbc:x", "stock")["preferTimestampNTZ"] == "true"
