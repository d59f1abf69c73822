"""Jobs that save VAT status to one store never undo each other."""

import os
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest

from shopledger import jobs
from shopledger.plans import status as ST
from shopledger.schemas import TAX_LINES, VAT_REQUESTS, VAT_STATUS
from shopledger.sources.status_store import STORE_SETTING, StatusStore
from shopledger.sources.tables import read_table

from .compare import assert_same_rows, spark_rows
from .ledger_rows import STATUS_ROWS, TAX_ROWS, item, ts

ISSUED, CANCELLED = "đã xuất", "đã hủy VAT"


@pytest.fixture
def store(spark):
    folder = tempfile.mkdtemp(prefix="shopledger-status-")
    spark.conf.set(STORE_SETTING, f"{folder}/store")
    spark.conf.set(jobs.STREAM_STATE_SETTING, f"{folder}/streams")
    yield f"{folder}/store"
    spark.conf.unset(STORE_SETTING)
    spark.conf.unset(jobs.STREAM_STATE_SETTING)


def test_apply_writes_snapshots_and_reads_see_the_saves(spark, sf01, store):
    first = jobs.apply_vat_status(spark, sf01)
    expected = ST.apply_vat_status(
        read_table(spark, sf01, "vat_status"),
        ST.latest_commands(ST.explode_requests(read_table(spark, sf01, "vat_requests"))),
    )
    assert_same_rows(spark_rows(first), spark_rows(expected))
    current = {(r.customer, r.doc_no): r.status for r in jobs.vat_status_current(spark, sf01).collect()}
    winners = {(r.customer, r.doc_no): r.status for r in jobs.vat_latest_commands(spark, sf01).collect()}
    assert all(current[k] == v for k, v in winners.items())
    # Saving the same requests again gives the same snapshot in a folder of its own.
    assert_same_rows(spark_rows(jobs.apply_vat_status(spark, sf01)), spark_rows(first))
    assert [v[:14] for v in sorted(os.listdir(f"{store}/snapshots"))] == ["v=000000000001", "v=000000000002"]


def test_three_jobs_save_in_turn_without_undoing_each_other(spark, tmp_path, store):
    def tables(name, requests):
        """Tables whose requests are those of one job."""
        folder = f"{tmp_path}/{name}"
        spark.createDataFrame(STATUS_ROWS, VAT_STATUS).write.parquet(f"{folder}/vat_status.parquet")
        spark.createDataFrame(TAX_ROWS, TAX_LINES).write.parquet(f"{folder}/tax_lines.parquet")
        spark.createDataFrame(requests, VAT_REQUESTS).write.parquet(f"{folder}/vat_requests.parquet")
        return folder

    def status():
        return {(r.customer, r.doc_no): r.status for r in ST.newest_status(spark, streamed).collect()}

    streamed = tables("streamed", [(1, ts("2024-03-16 09:00:00"), "Minh Long", [item("L2", True), item("B7", True)])])
    applied = tables("applied", [(2, ts("2024-03-16 10:00:00"), "Minh Long", [item("B1", False), item("B7", False)])])
    reloaded = tables("reloaded", [(3, ts("2024-03-16 08:00:00"), "Minh Long", [item("T3", True), item("L2", False)])])
    assert status()["Minh Long", "B1"] == ISSUED
    jobs.vat_status_stream(spark, streamed)
    assert (status()["Minh Long", "L2"], status()["Minh Long", "B7"]) == (ISSUED, ISSUED)
    jobs.apply_vat_status(spark, applied)
    documents = jobs.vat_save_and_reload(spark, reloaded)
    expected = {"B1": CANCELLED, "B7": CANCELLED, "L2": ISSUED, "T3": ISSUED}
    assert {r.doc_no: r.status for r in documents.where("customer = 'Minh Long'").collect()} == expected
    # The stream has nothing new to save, and leaves what the others have saved since.
    last = {(r.customer, r.doc_no): r.status for r in jobs.vat_status_stream(spark, streamed).collect()}
    assert last == status() == last | {("Minh Long", doc_no): s for doc_no, s in expected.items()}


def test_jobs_that_save_at_once_lose_nothing(spark, tmp_path):
    store = StatusStore(spark, f"{tmp_path}/store")
    base = spark.createDataFrame(STATUS_ROWS, VAT_STATUS)

    def save(number):
        requests = spark.createDataFrame([(number, ts("2024-03-16 09:00:00"), "An", [item(f"D{number}", True)])], VAT_REQUESTS)
        store.save(ST.latest_commands(ST.explode_requests(requests)))
        return store.write_snapshot(ST.apply_saves(base, store.saves()))

    with ThreadPoolExecutor(3) as pool:
        snapshots = list(pool.map(save, range(6)))
    assert {r.doc_no for r in store.saves().collect()} == {f"D{i}" for i in range(6)}
    assert len(set(snapshots)) == 6
    for number, path in enumerate(snapshots):
        assert f"D{number}" in {r.doc_no for r in spark.read.parquet(path).collect()}


def test_half_written_saves_do_not_count(spark, tmp_path):
    store = StatusStore(spark, f"{tmp_path}/store")
    assert store.saves().count() == 0
    commands = spark.createDataFrame([(1, ts("2024-03-16 09:00:00"), "An", [item("D1", True)])], VAT_REQUESTS)
    store.save(ST.latest_commands(ST.explode_requests(commands)))
    (batch,) = os.listdir(f"{tmp_path}/store/saves")
    os.remove(f"{tmp_path}/store/saves/{batch}/_SUCCESS")
    assert store.saves().count() == 0
