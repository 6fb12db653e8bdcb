"""Table schemas, readers and writers."""

from churnlens.sources.tables import SCHEMAS, read_table, stream_table
from churnlens.sources.storage import VersionedTable, work_path, write_snapshot

__all__ = ["SCHEMAS", "read_table", "stream_table", "VersionedTable", "work_path", "write_snapshot"]
