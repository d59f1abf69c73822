"""Scans rename the shop database's columns and cast them to the declared schemas."""

import datetime as dt
from decimal import Decimal

from shopledger.schemas import SALES_LINES, STOCK
from shopledger.sources.jdbc import to_relation


def test_stock_view_columns_are_renamed_and_cast(spark):
    # Column names as the database view spells them, in a different case, with
    # money as doubles; the values are made up for the test.
    raw = spark.createDataFrame(
        [("Bút bi", "cây", 5000.0, 120.5)], "TEN string, dvt string, GiaSi double, SoLuongConLai double"
    )
    out = to_relation(raw, "stock")
    assert out.schema == STOCK
    assert [tuple(r) for r in out.collect()] == [("Bút bi", "cây", Decimal("5000.0000"), Decimal("120.5000"))]


def test_sales_view_columns_are_renamed(spark):
    raw = spark.createDataFrame(
        [("B1", dt.datetime(2024, 3, 15), "HDBB", "An", "Minh Long", "Vở", 5, 8000, 40000)],
        "Chung_Tu string, Ngay timestamp_ntz, LoaiCT string, Tennv string, KhachHang string, TenHang string, "
        "So_Luong int, Dongia int, ThanhTien int",
    )
    out = to_relation(raw, "sales_lines")
    assert out.schema == SALES_LINES
    assert out.first().amount == Decimal("40000.0000")
