"""Scans of the shop database's views and status table over JDBC.

The database names its columns in Vietnamese; each scan renames them to the
schemas in :mod:`shopledger.schemas` and casts to the declared types, so the
reports run unchanged on a database scan or on Parquet files. Reads are split
into ``num_partitions`` range queries on a numeric or date column, so a large
view is scanned in parallel instead of through one connection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.schemas import TABLES

# The database's view or table behind each relation, and its column names
# mapped to ours (database column → relation column).
SHOP_VIEWS = {
    "stock": "vw_tonkho",
    "sales_lines": "vw_doanhso",
    "tax_lines": "vw_Chitietdonthue",
    "vat_status": "dbo.HoaDonThue_TrangThai",
}
SHOP_COLUMNS = {
    "stock": {"Ten": "product", "DVT": "unit", "Giasi": "wholesale_price", "SoLuongConLai": "qty_on_hand"},
    "sales_lines": {
        "Chung_tu": "doc_no",
        "Ngay": "doc_ts",
        "LoaiCT": "doc_type",
        "Tennv": "employee",
        "KhachHang": "customer",
        "TenHang": "product",
        "So_Luong": "quantity",
        "Dongia": "unit_price",
        "ThanhTien": "amount",
    },
    "tax_lines": {
        "ID": "line_id",
        "Chung_tu": "doc_no",
        "Ngay": "doc_ts",
        "LoaiCT": "doc_type",
        "KhachHang": "customer",
        "MST": "tax_id",
        "Ten_HoaDon": "invoice_name",
        "TenHang": "product",
        "So_Luong": "quantity",
        "DVT": "unit",
        "Dongia": "unit_price",
        "ThanhTien": "amount",
    },
    "vat_status": {
        "MaNhanVien": "clerk",
        "Makhach": "customer",
        "Chung_tu": "doc_no",
        "Ngaycapnhat": "updated_at",
        "Tinhtrang": "status",
    },
}


def to_relation(raw: DataFrame, name: str) -> DataFrame:
    """Rename a database scan's columns (case-insensitively) and cast to the declared schema."""
    by_lower = {c.lower(): c for c in raw.columns}
    mapping = SHOP_COLUMNS[name]
    cols = []
    for source, target in mapping.items():
        field = TABLES[name][target]
        cols.append(F.col(f"`{by_lower[source.lower()]}`").cast(field.dataType).alias(target))
    return raw.select(*cols)


def scan_options(url: str, name: str) -> dict[str, str]:
    """Options of a relation's scan. Times are read without a zone, as the database states them."""
    return {"url": url, "dbtable": SHOP_VIEWS[name], "preferTimestampNTZ": "true"}


def read_shop_view(
    spark: SparkSession,
    url: str,
    name: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int = 1,
) -> DataFrame:
    """Scan one relation from the shop database, split on ``partition_column`` when given."""
    reader = spark.read.format("jdbc").options(**scan_options(url, name))
    for k, v in properties.items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return to_relation(reader.load(), name)
