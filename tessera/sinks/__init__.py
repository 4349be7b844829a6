"""Writers for job output."""

from tessera.sinks.files import (
    list_subfolders,
    path_exists,
    write_json_lines,
    write_marker,
    write_table,
    write_text_lines,
)

__all__ = [
    "list_subfolders",
    "path_exists",
    "write_json_lines",
    "write_marker",
    "write_table",
    "write_text_lines",
]
