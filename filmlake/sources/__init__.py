"""Reading raw dumps, writing derived tables and exporting reports."""

from filmlake.sources.dumps import (
    DUMPS,
    DumpNotFoundError,
    DumpSpec,
    dump_candidates,
    dump_exists,
    locate_dump,
    read_dump,
    read_tsv,
)
from filmlake.sources.export import CSV_OPTIONS, export_csv
from filmlake.sources.fs import lasting_dir, path_exists, shared_dir
from filmlake.sources.tables import (
    checkpoint_table,
    current_version,
    read_table,
    write_table,
)

__all__ = [
    "CSV_OPTIONS",
    "DUMPS",
    "DumpNotFoundError",
    "DumpSpec",
    "checkpoint_table",
    "current_version",
    "dump_candidates",
    "dump_exists",
    "export_csv",
    "lasting_dir",
    "locate_dump",
    "path_exists",
    "read_dump",
    "read_table",
    "read_tsv",
    "shared_dir",
    "write_table",
]
