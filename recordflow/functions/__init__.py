"""Column expressions shared by the operators."""

from recordflow.functions.bands import AGE_BAND_BOUNDS, assign_band
from recordflow.functions.text import (
    TRIM_CHARS,
    WHITESPACE_CHARS,
    before_last,
    byte_length,
    count_equal_fields,
    field,
    field_or_empty,
    first_field_at,
    is_blank_line,
    java_regex_quote,
    java_trim,
    split_literal,
    split_tokens,
    strict_int,
    strip_cr,
)

__all__ = [
    "AGE_BAND_BOUNDS",
    "TRIM_CHARS",
    "WHITESPACE_CHARS",
    "assign_band",
    "before_last",
    "byte_length",
    "count_equal_fields",
    "field",
    "field_or_empty",
    "first_field_at",
    "is_blank_line",
    "java_regex_quote",
    "java_trim",
    "split_literal",
    "split_tokens",
    "strict_int",
    "strip_cr",
]
