"""Reading raw extracts, landing new ones, and publishing models."""

from farebox.sources.raw import (
    LOAD_TIME,
    RAW_KEYS,
    RAW_TABLES,
    RawTables,
    land,
    read_raw,
    require_columns,
)
from farebox.sources.catalog import publish_table, publish_view, resolve_namespace

__all__ = [
    "LOAD_TIME",
    "RAW_KEYS",
    "RAW_TABLES",
    "RawTables",
    "land",
    "read_raw",
    "require_columns",
    "publish_table",
    "publish_view",
    "resolve_namespace",
]
