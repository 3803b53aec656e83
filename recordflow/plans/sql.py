"""Building blocks of the DuckDB statements that state what each query returns.

Each query module keeps its own statement as a constant next to the query;
these helpers only spell the shared rules (trailing CR, strict integers,
employee lines, record validity) once.  Tables are views named after the
line tables.
"""

from __future__ import annotations


def strip_cr_sql(x: str) -> str:
    """One trailing carriage return removed."""
    return f"(CASE WHEN ends_with({x}, chr(13)) THEN left({x}, length({x}) - 1) ELSE {x} END)"


def strict_int_sql(x: str) -> str:
    """A signed 32-bit integer written as optional sign and ASCII digits, else NULL."""
    return f"(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS INTEGER) END)"


def java_trim_sql(x: str) -> str:
    """Leading and trailing characters U+0000 to U+0020 removed."""
    return rf"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def band_sql(x: str) -> str:
    """Age band: up to 20 is 0, 21 to 30 is 1, above 30 is 2."""
    return f"(CASE WHEN {x} <= 20 THEN 0 WHEN {x} <= 30 THEN 1 WHEN {x} > 30 THEN 2 END)"


WHITESPACE_TOKENS_SQL = r"list_filter(regexp_split_to_array(line, '[ \t\n\r\f]'), lambda x: x <> '')"

# Employee lines with their parsed fields, as CTEs named emp_split and employees.
EMPLOYEES_CTE = f"""
emp_split AS (
  SELECT path, line_no, arrived_at, {strip_cr_sql('line')} AS text,
         string_split({strip_cr_sql('line')},
                      CASE WHEN ends_with(path, '.tsv') THEN chr(9) WHEN ends_with(path, '.csv') THEN ',' END) AS fs
  FROM emp_lines
),
employees AS (
  SELECT path, line_no, arrived_at, text, fs[1] AS id, fs[2] AS name, {strict_int_sql('fs[3]')} AS age,
         fs[4] AS gender, {strict_int_sql('fs[5]')} AS salary
  FROM emp_split
  WHERE len(fs) >= 5 AND {strict_int_sql('fs[3]')} IS NOT NULL AND {strict_int_sql('fs[5]')} IS NOT NULL
)"""

# Record lines with their verdict, as CTEs named rec_tokens and records.
RECORDS_CTE = f"""
rec_tokens AS (
  SELECT path, line_no, {strip_cr_sql('line')} AS line,
         list_filter(string_split({strip_cr_sql('line')}, ','), lambda x: x <> '') AS toks
  FROM record_lines
),
records AS (
  SELECT path, line_no, line,
         CASE WHEN len(toks) < 4 THEN 'too_few_tokens'
              WHEN {strict_int_sql('toks[2]')} IS NULL THEN 'not_integer' END AS reason
  FROM rec_tokens
)"""

# Department lookup as the staff join builds it, as CTEs named dept_lines and departments.
DEPARTMENTS_CTE = f"""
dept_lines AS (
  SELECT line_no,
         {java_trim_sql("left(line, instr(line, chr(9)) - 1)")} AS dept_id,
         {java_trim_sql("substr(line, instr(line, chr(9)) + 1)")} AS dept_name
  FROM cache_lines
  WHERE path = '/cache/departments' AND instr(line, chr(9)) > 0
),
departments AS (
  SELECT dept_id, arg_max(dept_name, line_no) AS dept_name FROM dept_lines GROUP BY dept_id
)"""

# Staff lines split into seven fields with the looked-up department, as CTEs staff and staff_joined.
STAFF_CTE = f"""
staff AS (
  SELECT path, line_no, string_split({strip_cr_sql('line')}, chr(9)) AS fs
  FROM staff_lines
  WHERE {strip_cr_sql('line')} <> ''
),
staff_joined AS (
  SELECT s.path, s.line_no,
         coalesce(fs[1], '') AS f0, coalesce(fs[2], '') AS f1, coalesce(fs[3], '') AS f2,
         coalesce(fs[4], '') AS f3, coalesce(fs[5], '') AS f4, coalesce(fs[6], '') AS f5,
         coalesce(fs[7], '') AS f6,
         coalesce(nullif(d.dept_name, ''), 'NOT-FOUND') AS dept_name
  FROM staff s LEFT JOIN departments d ON coalesce(fs[7], '') = d.dept_id
)"""

# Names lookup: header skipped, comma split, strict integer value, later line wins.
NAMES_CTE = f"""
name_lines AS (
  SELECT line_no, string_split({strip_cr_sql('line')}, ',') AS fs
  FROM cache_lines
  WHERE path = '/cache/names.txt' AND line_no > 1
),
names AS (
  SELECT fs[1] AS name, arg_max({strict_int_sql('fs[2]')}, line_no) AS value
  FROM name_lines
  WHERE len(fs) >= 2 AND {strict_int_sql('fs[2]')} IS NOT NULL
  GROUP BY fs[1]
)"""

# Probe lines split on the sidecar's delimiter, as CTEs probe_delim and probes.
PROBES_CTE = f"""
probe_delim AS (
  SELECT CASE WHEN instr(l, '|') > 0 THEN regexp_extract(l, '(?s)^(.*)[|]', 1) ELSE l END AS d
  FROM (SELECT {strip_cr_sql('line')} AS l FROM cache_lines WHERE path = '/cache/probes.meta' AND line_no = 1)
),
probes AS (
  SELECT p.path, p.line_no, string_split({strip_cr_sql('p.line')}, probe_delim.d) AS fs
  FROM probe_lines p, probe_delim
)"""

ALLOW_CTE = f"""
allow AS (
  SELECT DISTINCT {strip_cr_sql('line')} AS value FROM cache_lines WHERE path = '/cache/allow.txt'
)"""
