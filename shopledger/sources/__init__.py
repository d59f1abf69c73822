"""Reading ledger relations and writing reports, snapshots and exports."""

from shopledger.sources.export import read_json_lines, write_json_lines
from shopledger.sources.jdbc import read_shop_view, to_relation
from shopledger.sources.snapshots import VersionedFolder
from shopledger.sources.status_store import StatusStore, status_store
from shopledger.sources.tables import read_table, read_vat_requests, table_path, work_root

__all__ = [
    "VersionedFolder",
    "StatusStore",
    "status_store",
    "read_shop_view",
    "to_relation",
    "read_json_lines",
    "read_table",
    "read_vat_requests",
    "table_path",
    "work_root",
    "write_json_lines",
]
