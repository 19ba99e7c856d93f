"""Table schemas, readers, writers and the shared workspace."""

from seatwise.sources.changes import Change, Changes
from seatwise.sources.tables import (
    RAW_SCHEMAS,
    UNREADABLE,
    Tables,
    TextTables,
    read_table,
    table_path,
    unique_requests,
    unique_students,
)
from seatwise.sources.workspace import (
    ensure_checkpoint_dir,
    feed_folder,
    make_folder,
    paths_like,
    run_folder,
    shared_dir,
    write_step,
)

__all__ = [
    "Change",
    "Changes",
    "RAW_SCHEMAS",
    "UNREADABLE",
    "Tables",
    "TextTables",
    "read_table",
    "table_path",
    "unique_requests",
    "unique_students",
    "ensure_checkpoint_dir",
    "feed_folder",
    "make_folder",
    "paths_like",
    "run_folder",
    "shared_dir",
    "write_step",
]
