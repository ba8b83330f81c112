"""Sources and sinks: source tables, CSV landing files, the lookup file, the table store."""
from phonefeed.sources.store import TableStore
from phonefeed.sources.tables import brand_specs, listing_rows, read_table, upload_events

__all__ = [
    "TableStore",
    "brand_specs",
    "listing_rows",
    "read_table",
    "upload_events",
]
