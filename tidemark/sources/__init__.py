"""Sources: declared-schema readers, bulk loads, API pages and landing rules."""

from tidemark.sources.tables import (
    SITE_STREAM,
    decode_change_feed,
    read_profile_landed,
    read_profile_pages,
    read_site_changes,
    read_site_feed,
    read_site_snapshot,
    read_table,
    table_path,
)

__all__ = [
    "SITE_STREAM",
    "decode_change_feed",
    "read_profile_landed",
    "read_profile_pages",
    "read_site_changes",
    "read_site_feed",
    "read_site_snapshot",
    "read_table",
    "table_path",
]
