"""Every job runs on a ledger whose tables have no rows."""

import tempfile

import pytest

from shopledger.__main__ import available_jobs
from shopledger.schemas import TABLES


@pytest.fixture(scope="module")
def empty_dir(spark):
    folder = tempfile.mkdtemp(prefix="shopledger-empty-")
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", sorted(available_jobs()))
def test_job_runs_on_empty_tables(spark, empty_dir, name):
    df = available_jobs()[name](spark, empty_dir)
    rows = df.collect()
    if name == "sales_grand_total":
        assert len(rows) == 1 and rows[0].is_total and rows[0].net_amount == 0
    elif name == "ledger_quality_report":
        assert len(rows) == 11 and all(r.failing_rows == 0 for r in rows)
    else:
        assert rows == []


def test_stream_jobs_read_tables_stored_as_folders(spark, sf01):
    from shopledger import jobs

    from .compare import assert_same_rows, spark_rows

    folder = tempfile.mkdtemp(prefix="shopledger-folders-")
    for name in TABLES:
        spark.read.parquet(f"{sf01}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    got = jobs.sales_by_employee_stream(spark, folder)
    want = jobs.sales_daily_by_employee(spark, sf01)
    assert_same_rows(spark_rows(got), spark_rows(want))
    assert_same_rows(spark_rows(jobs.vat_status_stream(spark, folder)), spark_rows(jobs.apply_vat_status(spark, sf01)))
