"""Input tables: declared schemas and readers."""

from .schemas import CALLS, SCHEMAS, SPEECH_FIELDS, calls_schema
from .tables import (
    TABLE_NAMES,
    Tables,
    load_tables,
    scan_accounts,
    scan_calls,
    scan_opportunities,
    scan_theme_lexicon,
    scan_user_roles,
    scan_user_snapshots,
    table_path,
    tables_from_sources,
)

__all__ = [
    "CALLS",
    "SCHEMAS",
    "SPEECH_FIELDS",
    "TABLE_NAMES",
    "Tables",
    "calls_schema",
    "load_tables",
    "scan_accounts",
    "scan_calls",
    "scan_opportunities",
    "scan_theme_lexicon",
    "scan_user_roles",
    "scan_user_snapshots",
    "table_path",
    "tables_from_sources",
]
