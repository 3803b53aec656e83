"""Readers for staged line tables, side files and raw text files."""

from recordflow.sources.side_files import (
    department_lookup_lines,
    first_line_value,
    load_allow_list,
    load_department_lookup,
    load_key_value_lookup,
    load_name_lookup,
    name_value_lines,
    side_file_present,
    sidecar_delimiter,
)
from recordflow.sources.tables import (
    ALLOW_LIST_PATH,
    BATCH_LABEL_PATH,
    DEPARTMENTS_PATH,
    LINE_TABLE_SCHEMA,
    NAMES_PATH,
    PROBES_META_PATH,
    read_lines,
    read_table,
    side_file,
)

__all__ = [
    "ALLOW_LIST_PATH",
    "BATCH_LABEL_PATH",
    "DEPARTMENTS_PATH",
    "LINE_TABLE_SCHEMA",
    "NAMES_PATH",
    "PROBES_META_PATH",
    "department_lookup_lines",
    "first_line_value",
    "load_allow_list",
    "load_department_lookup",
    "load_key_value_lookup",
    "load_name_lookup",
    "name_value_lines",
    "read_lines",
    "read_table",
    "side_file",
    "side_file_present",
    "sidecar_delimiter",
]
