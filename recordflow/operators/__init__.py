"""DataFrame operators: each takes DataFrames and column names and returns a DataFrame."""

from recordflow.operators.aggregates import first_of, last_per_key, match_vs_rest, max_per_group
from recordflow.operators.duplicates import duplicate_lines, file_fingerprints, resent_files
from recordflow.operators.joins import NOT_FOUND, broadcast_if_small, estimated_bytes, inner_lookup, lookup_join, semi_join
from recordflow.operators.offsets import line_offsets, n_line_records, skip_long_lines, with_offsets
from recordflow.operators.parsing import (
    EMPLOYEE_COLUMNS,
    file_separator,
    parse_employees,
    project_fields,
    strict_employee_rows,
    with_column_once,
    with_employee,
)
from recordflow.operators.ranking import arg_extreme, range_sorted, top_k_with_rank, with_position
from recordflow.operators.records import distinct_tagged, tag_records, validity_counts, with_verdict
from recordflow.operators.sinks import joined_line, read_text_lines, refuse_separator, split_key_value, write_text
from recordflow.operators.tokens import explode_tokens, term_count, word_counts

__all__ = [
    "EMPLOYEE_COLUMNS",
    "NOT_FOUND",
    "arg_extreme",
    "broadcast_if_small",
    "distinct_tagged",
    "duplicate_lines",
    "estimated_bytes",
    "explode_tokens",
    "file_fingerprints",
    "file_separator",
    "first_of",
    "inner_lookup",
    "joined_line",
    "last_per_key",
    "line_offsets",
    "lookup_join",
    "match_vs_rest",
    "max_per_group",
    "n_line_records",
    "parse_employees",
    "project_fields",
    "range_sorted",
    "read_text_lines",
    "refuse_separator",
    "resent_files",
    "semi_join",
    "skip_long_lines",
    "split_key_value",
    "strict_employee_rows",
    "tag_records",
    "term_count",
    "top_k_with_rank",
    "validity_counts",
    "with_column_once",
    "with_employee",
    "with_offsets",
    "with_position",
    "with_verdict",
    "word_counts",
    "write_text",
]
