"""Streams equal the batch reports however the input is split, and survive restarts."""

import os
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from shopledger.jobs import DAILY_REPORT as DAILY_SCHEMA
from shopledger.plans import sales as S
from shopledger.plans import status as ST
from shopledger.plans.sql import reference_sql
from shopledger.schemas import CODES, SALES_LINES
from shopledger.sources.status_store import SAVES, StatusStore
from shopledger.sources.tables import read_table
from shopledger.streaming.reports import current_report, maintain_grouped_report
from shopledger.streaming.vat_overdue import maintain_overdue_invoices, overdue_invoices
from shopledger.streaming.vat_status import current_snapshot, maintain_vat_status, rejected_commands, save_batch

from .compare import assert_same_rows, duck_rows, spark_rows
from .conftest import data_root, duck_for

DAILY = S.sales_by_period_and_employee


def split_table(src: str, parts: int, folder: str, start: int = 0, stop: int | None = None) -> list[str]:
    """Write the table's rows, in file order, as ``parts`` files with increasing times."""
    table = pq.read_table(src)
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    paths = []
    for i in range(start, parts if stop is None else stop):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))
        paths.append(path)
    return paths


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="shopledger-stream-")


def run_sales_stream(spark, src, state, ckpt, compact_every=50):
    q = maintain_grouped_report(
        spark, src, SALES_LINES, state, ckpt, "day", lambda: F.to_date("doc_ts"), ["employee"],
        CODES.sale, CODES.ret, DAILY_SCHEMA, max_files_per_trigger=1, compact_every=compact_every,
    )
    q.awaitTermination()


def test_daily_report_stream_equals_batch_in_many_batches(spark, scratch):
    src_table = os.path.join(data_root(), "sf0.001", "sales_lines.parquet")
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    split_table(src_table, 7, src)
    run_sales_stream(spark, src, f"{scratch}/state", f"{scratch}/ckpt")
    got = current_report(spark, f"{scratch}/state", DAILY_SCHEMA)
    want = DAILY(spark.read.schema(SALES_LINES).parquet(src_table), "day")
    assert_same_rows(spark_rows(got), spark_rows(want))


def test_batch_rewrites_only_the_months_it_touches(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    lines = pq.read_table(os.path.join(data_root(), "sf0.001", "sales_lines.parquet"))
    months = lines["doc_ts"].to_pandas().dt.strftime("%Y-%m")
    last = (months == "2024-05").to_numpy()
    for i, chosen in enumerate((~last, last)):
        pq.write_table(lines.filter(pa.array(chosen)), f"{src}/part-{i}.parquet")
        os.utime(f"{src}/part-{i}.parquet", (time.time() - 100 + i,) * 2)
    run_sales_stream(spark, src, f"{scratch}/state", f"{scratch}/ckpt")
    first, second = sorted(v for v in os.listdir(f"{scratch}/state/report") if v.startswith("v="))
    assert [m for m in os.listdir(f"{scratch}/state/report/{second}") if "=" in m] == ["_part=2024-05-01"]
    assert "_part=2024-05-01" not in os.listdir(f"{scratch}/state/report/{first}")
    got = current_report(spark, f"{scratch}/state", DAILY_SCHEMA)
    assert_same_rows(spark_rows(got), spark_rows(DAILY(spark.read.schema(SALES_LINES).parquet(src), "day")))


def test_daily_report_stream_with_compaction_equals_batch(spark, scratch):
    src_table = os.path.join(data_root(), "sf0.001", "sales_lines.parquet")
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    split_table(src_table, 7, src)
    run_sales_stream(spark, src, f"{scratch}/state", f"{scratch}/ckpt", compact_every=2)
    assert len([n for n in os.listdir(f"{scratch}/state/compacted") if n.startswith("v=")]) == 3
    got = current_report(spark, f"{scratch}/state", DAILY_SCHEMA)
    want = DAILY(spark.read.schema(SALES_LINES).parquet(src_table), "day")
    assert_same_rows(spark_rows(got), spark_rows(want))


def test_daily_report_stream_restarts_without_loss_or_double_count(spark, scratch):
    src_table = os.path.join(data_root(), "sf0.001", "sales_lines.parquet")
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    split_table(src_table, 6, src, 0, 3)
    run_sales_stream(spark, src, f"{scratch}/state", f"{scratch}/ckpt")
    split_table(src_table, 6, src, 3, 6)
    run_sales_stream(spark, src, f"{scratch}/state", f"{scratch}/ckpt")
    got = current_report(spark, f"{scratch}/state", DAILY_SCHEMA)
    want = DAILY(spark.read.schema(SALES_LINES).parquet(src_table), "day")
    assert_same_rows(spark_rows(got), spark_rows(want))


def test_vat_status_stream_equals_batch_whatever_the_split(spark, scratch):
    base_dir = os.path.join(data_root(), "sf0.01")
    src_table = os.path.join(base_dir, "vat_requests.parquet")
    base = read_table(spark, base_dir, "vat_status")
    requests = read_table(spark, base_dir, "vat_requests")
    want = ST.apply_vat_status(base, ST.latest_commands(ST.explode_requests(requests)))
    for parts in (1, 4):
        run = os.path.join(scratch, f"split{parts}")
        os.makedirs(f"{run}/in")
        split_table(src_table, parts, f"{run}/in")
        q = maintain_vat_status(spark, f"{run}/in", base, f"{run}/state", f"{run}/ckpt", max_files_per_trigger=1)
        q.awaitTermination()
        assert_same_rows(spark_rows(current_snapshot(spark, f"{run}/state")), spark_rows(want))


def test_vat_status_late_older_request_does_not_override(spark, scratch):
    from shopledger.schemas import VAT_STATUS

    from .ledger_rows import REQUEST_ROWS, STATUS_ROWS, ts

    base = spark.createDataFrame(STATUS_ROWS, VAT_STATUS)
    arrow_schema = pa.schema(
        [
            ("request_id", pa.int64()),
            ("requested_at", pa.timestamp("us")),
            ("khachhang", pa.string()),
            ("data", pa.list_(pa.struct([("chung_tu", pa.string()), ("checked", pa.bool_())]))),
        ]
    )
    rid, at, who, items = REQUEST_ROWS[1]  # 10:00, ticks T3
    newer = [{"request_id": rid, "requested_at": at, "khachhang": who, "data": items}]
    older = [
        {
            "request_id": 0,
            "requested_at": ts("2024-03-16 08:00:00"),
            "khachhang": "Minh Long",
            "data": [{"chung_tu": "T3", "checked": False}, {"chung_tu": None, "checked": None}],
        }
    ]
    os.makedirs(f"{scratch}/in")
    for i, batch in enumerate((newer, older)):
        pq.write_table(pa.Table.from_pylist(batch, schema=arrow_schema), f"{scratch}/in/part-{i}.parquet")
        stamp = time.time() - 100 + i
        os.utime(f"{scratch}/in/part-{i}.parquet", (stamp, stamp))
    q = maintain_vat_status(spark, f"{scratch}/in", base, f"{scratch}/state", f"{scratch}/ckpt", max_files_per_trigger=1)
    q.awaitTermination()
    snap = {(r.customer, r.doc_no): r.status for r in current_snapshot(spark, f"{scratch}/state").collect()}
    assert snap[("Minh Long", "T3")] == "đã xuất"
    assert len([v for v in os.listdir(f"{scratch}/state/status") if v.startswith("v=")]) == 2
    assert [(r.request_id, r.reason) for r in rejected_commands(spark, f"{scratch}/state").collect()] == [
        (0, "null_doc_no")
    ]


def test_repeated_batch_changes_nothing(spark, scratch):
    from shopledger.schemas import VAT_STATUS

    from .ledger_rows import STATUS_ROWS, ts

    base = spark.createDataFrame(STATUS_ROWS, VAT_STATUS)
    commands = spark.createDataFrame([("Minh Long", "B1", ts("2024-03-16 09:00:00"), 1, 0, False), (None, "B1", None, 1, 1, True)], SAVES)
    store = StatusStore(spark, f"{scratch}/state")
    save_batch(spark, base, store, f"{scratch}/state")(commands, 0)
    save_batch(spark, base, store, f"{scratch}/state")(commands, 0)
    assert len([v for v in os.listdir(f"{scratch}/state/status") if v.startswith("v=")]) == 1
    store.save(store.saves())  # as by a run that was stopped between its two writes
    for status in (current_snapshot(spark, f"{scratch}/state"), ST.apply_saves(base, store.saves())):
        assert {(r.customer, r.doc_no): (r.clerk, r.status) for r in status.collect()}[("Minh Long", "B1")] == ("nv01", "đã hủy VAT")
        assert status.count() == len(STATUS_ROWS)


def test_vat_status_stream_restarts_without_loss_or_double_apply(spark, scratch):
    base_dir = os.path.join(data_root(), "sf0.01")
    src_table = os.path.join(base_dir, "vat_requests.parquet")
    base = read_table(spark, base_dir, "vat_status")
    requests = read_table(spark, base_dir, "vat_requests")
    want = ST.apply_vat_status(base, ST.latest_commands(ST.explode_requests(requests)))
    os.makedirs(f"{scratch}/in")
    split_table(src_table, 6, f"{scratch}/in", 0, 2)
    maintain_vat_status(spark, f"{scratch}/in", base, f"{scratch}/state", f"{scratch}/ckpt").awaitTermination()
    split_table(src_table, 6, f"{scratch}/in", 2, 6)
    maintain_vat_status(
        spark, f"{scratch}/in", base, f"{scratch}/state", f"{scratch}/ckpt", max_files_per_trigger=2
    ).awaitTermination()
    assert_same_rows(spark_rows(current_snapshot(spark, f"{scratch}/state")), spark_rows(want))
    rejects = rejected_commands(spark, f"{scratch}/state")
    assert_same_rows(spark_rows(rejects.select("request_id", "pos", "reason")), spark_rows(
        ST.command_rejects(ST.explode_requests(requests)).select("request_id", "pos", "reason")
    ))


def test_daily_report_stream_tolerates_empty_files(spark, scratch):
    src_table = os.path.join(data_root(), "sf0.001", "sales_lines.parquet")
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    empty = pq.read_table(src_table).slice(0, 0)
    pq.write_table(empty, os.path.join(src, "part-0000-empty.parquet"))
    stamp = time.time() - 2000
    os.utime(os.path.join(src, "part-0000-empty.parquet"), (stamp, stamp))
    split_table(src_table, 3, src)
    run_sales_stream(spark, src, f"{scratch}/state", f"{scratch}/ckpt")
    got = current_report(spark, f"{scratch}/state", DAILY_SCHEMA)
    want = DAILY(spark.read.schema(SALES_LINES).parquet(src_table), "day")
    assert_same_rows(spark_rows(got), spark_rows(want))


def test_vat_status_stream_reads_json_lines(spark, scratch):
    import json

    from shopledger.schemas import VAT_STATUS

    from .ledger_rows import REQUEST_ROWS, STATUS_ROWS

    base = spark.createDataFrame(STATUS_ROWS, VAT_STATUS)
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/requests.jsonl", "w", encoding="utf-8") as out:
        for rid, at, who, items in REQUEST_ROWS:
            row = {"request_id": rid, "requested_at": at.isoformat(), "khachhang": who, "data": items}
            out.write(json.dumps(row, ensure_ascii=False) + "\n")
    q = maintain_vat_status(spark, f"{scratch}/in", base, f"{scratch}/state", f"{scratch}/ckpt", fmt="json")
    q.awaitTermination()
    requests = spark.createDataFrame(REQUEST_ROWS, "request_id bigint, requested_at timestamp_ntz, khachhang string, "
                                     "data array<struct<chung_tu: string, checked: boolean>>")
    want = ST.apply_vat_status(base, ST.latest_commands(ST.explode_requests(requests)))
    assert_same_rows(spark_rows(current_snapshot(spark, f"{scratch}/state")), spark_rows(want))


def test_overdue_invoices_whatever_the_split_and_restarts(spark, scratch):
    tables = os.path.join(data_root(), "sf0.001")
    names = ("tax_lines", "vat_status_changes")
    for name in names:
        os.makedirs(f"{scratch}/{name}")
    sources = [(f"{scratch}/{name}", None) for name in names]
    # The saves are ahead first, then the documents; each run goes on where the last one stopped.
    for documents, saves in (((0, 1), (0, 4)), ((1, 5), (4, 4)), ((5, 5), (4, 6))):
        split_table(f"{tables}/tax_lines.parquet", 5, sources[0][0], *documents)
        split_table(f"{tables}/vat_status_changes.parquet", 6, sources[1][0], *saves)
        for query in maintain_overdue_invoices(spark, *sources, f"{scratch}/run", max_files_per_trigger=2):
            query.awaitTermination()
    found = overdue_invoices(spark, f"{scratch}/run/documents", f"{scratch}/run/issues", "2025-01-01")
    _, want = duck_rows(duck_for(tables), reference_sql()["vat_overdue_stream"])
    assert want
    assert_same_rows(spark_rows(found), want)
