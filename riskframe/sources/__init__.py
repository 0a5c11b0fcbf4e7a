"""Table schemas, readers and ingest jobs."""

from riskframe.sources.tables import SCHEMAS, read_table, table_path

__all__ = ["SCHEMAS", "read_table", "table_path"]
