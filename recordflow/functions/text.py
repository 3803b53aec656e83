"""Column expressions for schema-on-read text.

Every helper here returns a `Column`, so the work stays inside Spark's
generated code: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate whitespace tokens: space, tab, line feed,
# carriage return and form feed.  Vertical tab and no-break space are
# ordinary token characters.
WHITESPACE_CHARS = " \t\n\r\f"

# Characters removed by a Java-style trim: every code point from U+0000 to U+0020.
TRIM_CHARS = "".join(chr(code) for code in range(0x21))

# A strict integer: optional sign, then ASCII digits only, nothing around them.
STRICT_INT_PATTERN = r"\A[+-]?[0-9]+\z"

# Characters that make a line blank for file profiles: spaces, tabs,
# carriage returns, form feeds and vertical tabs.
BLANK_LINE_PATTERN = r"\A[ \t\r\f\x0B]*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_regex_quote(text: str) -> str:
    """Quote `text` so that a Java regular expression matches it literally."""
    if not text:
        raise ValueError("a separator must not be empty")
    return "".join(ch if ch.isalnum() else "\\" + ch for ch in text)


def strip_cr(c: Column | str) -> Column:
    """Drop one trailing carriage return, as left behind by CRLF files."""
    c = _col(c)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def java_trim(c: Column | str) -> Column:
    """Remove leading and trailing characters U+0000 to U+0020."""
    return F.btrim(_col(c), F.lit(TRIM_CHARS))


def strict_int(c: Column | str) -> Column:
    """Parse a signed 32-bit integer written as `[+-]digits`; NULL otherwise.

    Padding, decimal points, exponents, hex and non-ASCII digits are
    rejected; values outside 32 bits become NULL.
    """
    c = _col(c)
    return F.when(c.rlike(STRICT_INT_PATTERN), c.try_cast("int"))


def split_literal(c: Column | str, sep: str | Column, limit: int = -1) -> Column:
    """Split on a literal separator, keeping every empty field.

    `sep` may be a Python string (quoted here) or a Column holding a
    one-character separator such as `,` or a tab.
    """
    pattern = F.lit(java_regex_quote(sep)) if isinstance(sep, str) else sep
    return F.split(_col(c), pattern, limit)


def field(fields: Column, position: int) -> Column:
    """Field at 1-based `position`, or NULL when the row is shorter."""
    return F.get(fields, position - 1)


def field_or_empty(fields: Column, position: int) -> Column:
    """Field at 1-based `position`, or the empty string when the row is shorter."""
    return F.coalesce(field(fields, position), F.lit(""))


def split_tokens(c: Column | str, delimiters: str = WHITESPACE_CHARS) -> Column:
    """Tokens between any of the delimiter characters, empty tokens dropped.

    Every delimiter is first mapped to the first one with `translate`, so the
    split is on a single literal character, which the JVM splits without
    compiling a regular expression per row.
    """
    if not delimiters:
        raise ValueError("at least one delimiter is needed")
    c = _col(c)
    first = delimiters[0]
    if len(delimiters) > 1:
        c = F.translate(c, delimiters[1:], first * (len(delimiters) - 1))
    return F.array_remove(F.split(c, java_regex_quote(first), -1), "")


def count_equal_fields(c: Column | str, sep: str, term: str) -> Column:
    """Number of fields of a literal split that equal `term` exactly."""
    return F.size(F.filter(split_literal(c, sep), lambda t: t == F.lit(term)))


def byte_length(c: Column | str) -> Column:
    """UTF-8 byte length."""
    return F.octet_length(_col(c))


def is_blank_line(c: Column | str) -> Column:
    """True for lines made only of spaces, tabs, carriage returns, form feeds or vertical tabs."""
    return _col(c).rlike(BLANK_LINE_PATTERN)


def before_last(c: Column | str, marker: str) -> Column:
    """Text before the last occurrence of `marker`, or the whole text without one."""
    c = _col(c)
    # substring_index(s, m, -1) is the text after the last marker; cut it and the marker off.
    tail = F.substring_index(c, marker, -1)
    head_len = F.length(c) - F.length(tail) - F.lit(len(marker))
    return F.when(F.instr(c, marker) > 0, c.substr(F.lit(1), head_len)).otherwise(c)


def first_field_at(c: Column | str, sep: str) -> tuple[Column, Column]:
    """Split once at the first `sep`: (text before, text after). NULLs when absent."""
    c = _col(c)
    pos = F.instr(c, sep)
    head = F.when(pos > 0, c.substr(F.lit(1), pos - 1))
    tail = F.when(pos > 0, c.substr(pos + F.lit(len(sep)), F.lit(2147483647)))
    return head, tail
