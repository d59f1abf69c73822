"""Reports over small hand-made tables whose expected rows are worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from shopledger.plans import sales as S
from shopledger.plans import status as ST
from shopledger.plans import stock as K
from shopledger.plans import vat as V

from .ledger_rows import d, frames, ts

AS_OF = "2024-03-15"


@pytest.fixture(scope="module")
def t(spark):
    return frames(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_stock_search_ignores_case_not_accents(t):
    out = rows(K.stock_search(t["stock"], "BÚT"))
    assert out == [("Bút bi", "cây", d(5000), d(120)), ("bút chì", "cây", d(3000), d(-4))]


def test_stock_search_wildcards_and_empty_keyword(t):
    assert [r[0] for r in rows(K.stock_search(t["stock"], "b_t"))] == ["But xoa", "Bút bi", "bút chì"]
    # An empty keyword or a bare % matches every non-NULL name.
    assert len(rows(K.stock_search(t["stock"], ""))) == 5
    assert len(rows(K.stock_search(t["stock"], "%"))) == 5
    assert rows(K.stock_search(t["stock"], "\\")) == []


def test_stock_search_pages(t):
    stock = t["stock"]
    assert len(rows(K.stock_search(stock, "", page=1, page_size=2))) == 2
    assert [r[0] for r in rows(K.stock_search(stock, "", page=3, page_size=2))] == ["bút chì"]
    assert rows(K.stock_search(stock, "", page=4, page_size=2)) == []
    assert rows(K.stock_search(stock, "", page=0, page_size=2)) == []
    assert rows(K.stock_search(stock, "", page=-1, page_size=2)) == []
    assert len(rows(K.stock_search(stock, "", page=None, page_size=2))) == 2


def test_stock_search_ranked_flags(t):
    out = K.stock_search_ranked(t["stock"], "", page_size=2).orderBy("row_num").collect()
    assert [r.row_num for r in out] == [1, 2, 3, 4, 5]
    assert [r.page for r in out] == [1, 1, 2, 2, 3]
    assert {r.page_count for r in out} == {3}
    assert [r.has_prev for r in out] == [False, False, True, True, True]
    assert [r.has_next for r in out] == [True, True, True, True, False]


def test_sales_by_employee_day(t):
    out = rows(S.sales_by_employee(t["sales_lines"], "day", AS_OF))
    # Chi has only another code: zeros. The NULL employee has one return.
    # Dung's only sale has a NULL amount, so the sum is NULL and sorts last.
    assert out == [
        ("An", 2, 1, d(88000)),
        ("Chi", 0, 0, d(0)),
        (None, 0, 1, d(-3000)),
        ("Dung", 1, 0, None),
    ]


def test_sales_by_employee_3days_has_no_upper_bound(t):
    out = rows(S.sales_by_employee(t["sales_lines"], "3days", AS_OF))
    assert ("Bình", 2, 0, d(43000)) in out  # B3 is a second too early; B4 is in the future
    assert len(out) == 5


def test_sales_by_employee_month(t):
    out = rows(S.sales_by_employee(t["sales_lines"], "month", AS_OF))
    assert out[:2] == [("An", 2, 1, d(88000)), ("Bình", 2, 0, d(80000))]


def test_grand_total_counts_null_as_zero(t):
    out = rows(S.sales_grand_total(t["sales_lines"], AS_OF, period="day"))
    assert out[-1] == (None, None, None, d(85000), True)
    assert all(r[-1] is False for r in out[:-1])


def test_grand_total_of_empty_period_is_zero(t):
    out = rows(S.sales_grand_total(t["sales_lines"], "2030-01-01", period="day"))
    assert out == [(None, None, None, d(0), True)]


def test_sales_by_customer_ties_and_apostrophe(t):
    out = rows(S.sales_by_customer(t["sales_lines"], "Bình", "month", AS_OF))
    assert out == [("O'Neil", 1, 0, d(40000), 1), ("Sao Mai", 1, 0, d(40000), 2)]


def test_sales_by_product_mean_price_includes_returns(t):
    out = rows(S.sales_by_product(t["sales_lines"], "An", "Minh Long", "day", AS_OF))
    assert out == [
        ("Bút bi", d(11), d(2), Decimal("5500.00000000"), d(48000), 1),
        ("Vở kẻ", d(5), d(0), Decimal("8000.00000000"), d(40000), 2),
    ]


def test_hierarchy_levels_add_up(t):
    h = S.sales_hierarchy(t["sales_lines"], "day", AS_OF).collect()
    grand = [r for r in h if r.level == 0]
    assert len(grand) == 1 and grand[0].net_amount == d(85000)
    level1 = {r.employee: r.net_amount for r in h if r.level == 1}
    assert level1["An"] == d(88000) and level1["Chi"] == d(0)
    # Document counts are distinct per level: B1 has two products but counts once for An.
    an = [r for r in h if r.level == 1 and r.employee == "An"][0]
    assert an.sale_docs == 2


def test_hierarchy_of_empty_period_has_no_rows(t):
    assert S.sales_hierarchy(t["sales_lines"], "day", "2030-01-01").count() == 0


def test_vat_customer_summary(t):
    out = rows(V.vat_customer_summary(t["tax_lines"], "2024-03-01", "2024-03-15"))
    # Retail L2 counts 0; B7 (10:00 on the last day) is out; two tax codes split Sao Mai.
    assert out == [
        ("Minh Long", "0000000001", "Cty Minh Long", 1, 1, d(78000)),
        ("Sao Mai", None, "Cty Sao Mai", 1, 0, d(40000)),
        ("Sao Mai", "0000000003", "Cty Sao Mai", 1, 0, d(8000)),
        (None, "0000000002", "Cty Hoa Cau", 1, 0, d(6000)),
    ]


def test_vat_documents_with_status(t):
    out = rows(V.vat_documents(t["tax_lines"], t["vat_status"], "Minh Long", "2024-03-01", "2024-03-15"))
    assert out == [
        ("Minh Long", "B1", ts("2024-03-15 00:00:00"), d(90000), "đã xuất", ts("2024-03-15 08:00:00")),
        ("Minh Long", "L2", ts("2024-03-14 00:00:00"), d(7000), None, None),
        ("Minh Long", "T3", ts("2024-03-13 00:00:00"), d(12000), "đã hủy VAT", ts("2024-03-14 08:00:00")),
    ]


def test_repeated_status_rows_do_not_multiply_amounts(t):
    out = rows(V.vat_documents(t["tax_lines"], t["vat_status"], "Sao Mai", "2024-03-01", "2024-03-15"))
    assert out == [
        ("Sao Mai", "B2", ts("2024-03-13 00:00:00"), d(40000), "đã xuất", ts("2024-03-14 09:00:00")),
        ("Sao Mai", "B9", ts("2024-03-01 00:00:00"), d(8000), None, None),
    ]


def test_vat_document_lines_in_line_order(t):
    out = rows(V.vat_document_lines(t["tax_lines"], "B1"))
    assert [(r[0], r[4]) for r in out] == [(1, "Vở kẻ"), (2, "Bút bi")]


def test_default_range_clamps_short_month():
    from shopledger.functions.periods import default_date_range

    assert default_date_range(None, "2024-06-30", "2024-05-31") == (dt.date(2024, 2, 29), dt.date(2024, 5, 31))
    assert default_date_range("2024-01-01", "2024-02-01", "2024-05-31") == (dt.date(2024, 1, 1), dt.date(2024, 2, 1))


def test_apply_vat_status_last_write_wins(t):
    commands = ST.explode_requests(t["vat_requests"])
    winners = ST.latest_commands(commands)
    out = sorted(rows(ST.apply_vat_status(t["vat_status"], winners)), key=lambda r: (r[1], r[2]))
    assert out == [
        ("nv01", "Minh Long", "B1", ts("2024-03-16 09:00:00"), "đã xuất"),
        ("ketoan", "Minh Long", "B7", ts("2024-03-16 10:00:00"), "đã hủy VAT"),
        ("ketoan", "Minh Long", "L2", ts("2024-03-16 09:00:00"), "đã hủy VAT"),
        ("ketoan", "Minh Long", "T3", ts("2024-03-16 10:00:00"), "đã xuất"),
        ("ketoan", "Sao Mai", "B2", ts("2024-03-14 09:00:00"), "đã xuất"),
        ("ketoan", "Sao Mai", "B2", ts("2024-03-14 09:00:00"), "đã xuất"),
        ("ketoan", "Sao Mai", "L2", ts("2024-03-14 09:00:00"), "đã xuất"),
    ]


def test_apply_vat_status_replay_changes_nothing(t):
    commands = ST.explode_requests(t["vat_requests"].unionByName(t["vat_requests"]), dedupe=False)
    once = ST.apply_vat_status(t["vat_status"], ST.latest_commands(ST.explode_requests(t["vat_requests"])))
    twice = ST.apply_vat_status(once, ST.latest_commands(commands))
    assert sorted(rows(once), key=str) == sorted(rows(twice), key=str)


def test_null_keys_are_rejected_and_never_applied(spark, t):
    from shopledger.schemas import VAT_REQUESTS

    bad = spark.createDataFrame(
        [(9, ts("2024-03-17 09:00:00"), None, [{"chung_tu": "B1", "checked": False}]),
         (10, ts("2024-03-17 10:00:00"), "Minh Long", [{"chung_tu": None, "checked": True}])],
        VAT_REQUESTS,
    )
    rejects = rows(ST.command_rejects(ST.explode_requests(bad)).select("request_id", "reason"))
    assert sorted(rejects) == [(9, "null_customer"), (10, "null_doc_no")]
    assert ST.latest_commands(ST.explode_requests(bad)).count() == 0


def test_build_requests_ticks_issued_documents(t):
    out = ST.build_requests(t["tax_lines"], t["vat_status"], "2024-03-01", "2024-03-15").collect()
    by = {r.khachhang: [(i.chung_tu, i.checked) for i in r.data] for r in out}
    assert by["Minh Long"] == [("B1", True), ("L2", False), ("T3", False)]
    assert by["Sao Mai"] == [("B2", True), ("B9", False)]


def test_requests_audit_counts(t):
    out = {r.request_id: r for r in ST.requests_audit(t["vat_requests"]).collect()}
    assert (out[1].items, out[1].issued_items, out[1].cancelled_items, out[1].repeated_docs) == (4, 2, 2, 1)
    assert (out[2].items, out[2].issued_items, out[2].cancelled_items) == (2, 1, 1)
    assert (out[3].items, out[3].rejected_items, out[3].deliveries) == (0, 0, 1)


def test_stock_search_bracket_classes(t):
    out = [r[0] for r in rows(K.stock_search(t["stock"], "giấy [a]4", bracket_classes=True))]
    assert out == ["Giấy A4"]
    out = [r[0] for r in rows(K.stock_search(t["stock"], "giấy [^a]4", bracket_classes=True))]
    assert out == ["Giấy B4"]
    # Without the option a bracket is an ordinary character.
    assert rows(K.stock_search(t["stock"], "[a]4")) == []


def test_stock_search_collated_sort(t):
    # Under a case-insensitive collation accents only break ties of the letters.
    out = [r[0] for r in rows(K.stock_search(t["stock"], "b", collation="UNICODE_CI"))]
    assert out == ["Bút bi", "bút chì", "But xoa", "Giấy B4"]
    # By code points upper case comes first and accented letters last.
    assert [r[0] for r in rows(K.stock_search(t["stock"], "b"))] == ["But xoa", "Bút bi", "Giấy B4", "bút chì"]


def test_shared_document_number_and_two_timestamps(spark):
    from shopledger.schemas import TAX_LINES, VAT_STATUS

    # Made-up lines: D1 is used by two customers; D2 has lines at two times.
    lines = [
        (1, "D1", ts("2024-03-10 00:00:00"), "HDBB", "Minh Long", "01", "A", "x", d(1), "c", d(10), d(10)),
        (2, "D1", ts("2024-03-11 00:00:00"), "HDBB", "Sao Mai", "02", "B", "y", d(1), "c", d(20), d(20)),
        (3, "D2", ts("2024-03-12 00:00:00"), "HDBB", "Minh Long", "01", "A", "x", d(1), "c", d(30), d(30)),
        (4, "D2", ts("2024-03-12 08:00:00"), "HDBB", "Minh Long", "01", "A", "y", d(2), "c", d(40), d(80)),
    ]
    tax = spark.createDataFrame(lines, TAX_LINES)
    status = spark.createDataFrame([], VAT_STATUS)
    # The detail page filters by number only, so both customers' lines show.
    detail = V.vat_document_lines(tax, "D1").collect()
    assert [(r.line_no, r.customer) for r in detail] == [(1, "Minh Long"), (2, "Sao Mai")]
    # A document with two times gives two rows.
    docs = rows(V.vat_documents(tax, status, "Minh Long", "2024-03-01", "2024-03-31"))
    assert [(r[1], r[2], r[3]) for r in docs] == [
        ("D2", ts("2024-03-12 08:00:00"), d(80)),
        ("D2", ts("2024-03-12 00:00:00"), d(30)),
        ("D1", ts("2024-03-10 00:00:00"), d(10)),
    ]
    summaries = {r.doc_no: (r.customer, r.doc_ts, r.lines, r.total_amount) for r in V.vat_document_summaries(tax).collect()}
    assert summaries["D1"] == ("Minh Long", ts("2024-03-10 00:00:00"), 2, d(30))
    assert summaries["D2"] == ("Minh Long", ts("2024-03-12 00:00:00"), 2, d(110))


def test_build_requests_order_does_not_depend_on_the_session_time_zone(spark, t):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        out = ST.build_requests(t["tax_lines"], t["vat_status"], "2024-03-01", "2024-03-15").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    by = {r.khachhang: [i.chung_tu for i in r.data] for r in out}
    assert by["Minh Long"] == ["B1", "L2", "T3"]


def test_periods_do_not_depend_on_the_session_time_zone(spark, t):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Ho_Chi_Minh")
        day = rows(S.sales_by_employee(t["sales_lines"], "day", AS_OF))
        vat = rows(V.vat_customer_summary(t["tax_lines"], "2024-03-01", "2024-03-15"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert day[0] == ("An", 2, 1, d(88000)) and len(day) == 4
    assert vat[0] == ("Minh Long", "0000000001", "Cty Minh Long", 1, 1, d(78000)) and len(vat) == 4


def test_amount_mismatch_is_exact_to_the_last_decimal(spark):
    from shopledger.plans.quality import ledger_quality_report
    from shopledger.schemas import SALES_LINES

    # Made-up lines: 0.0002 x 0.0002 = 0.00000004 is not the stored 0.
    lines = [
        ("D1", ts("2024-01-01 00:00:00"), "HDBB", "An", "K", "P", d("2.5"), d(4000), d(10000)),
        ("D2", ts("2024-01-01 00:00:00"), "HDBB", "An", "K", "P", d("0.0002"), d("0.0002"), d(0)),
    ]
    report = {r.check_name: r.failing_rows for r in ledger_quality_report(spark.createDataFrame(lines, SALES_LINES)).collect()}
    assert report["amount_mismatch"] == 1
