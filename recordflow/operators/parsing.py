"""Parsing of delimited lines into typed positional fields.

Fields are addressed by position, empty fields are kept, nothing is trimmed
and quotes mean nothing, so `spark.read.csv` (which handles quotes, skips
blank lines and turns empty fields into NULL) is not used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructType

from recordflow.functions import field, split_literal, strict_int, strip_cr
from recordflow.functions.text import STRICT_INT_PATTERN

# Employee record layout: id, name, age, gender, salary; age and salary are integers.
EMPLOYEE_COLUMNS = ("id", "name", "age", "gender", "salary")


def file_separator(path: Column | str) -> Column:
    """Separator of an employee file from its name: tab for `.tsv`, comma for `.csv`, else NULL."""
    path = F.col(path) if isinstance(path, str) else path
    return F.when(path.endswith(".tsv"), F.lit("\t")).when(path.endswith(".csv"), F.lit(","))


def employee_fields(path: Column | str = "path", line: Column | str = "line") -> Column:
    """The first five fields of an employee line (the sixth element holds any rest)."""
    line = F.col(line) if isinstance(line, str) else line
    return split_literal(strip_cr(line), file_separator(path), 6)


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """`df` with column `name` set to `value`, evaluated once per row.

    The value comes out of a generator over a one-element array.  Spark keeps
    a generator in place, so filters and aggregates above it read the stored
    value, whereas a plain column would be copied into every pushed-down
    predicate that uses it and evaluated again there.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def _employee_record(fields: Column) -> Column:
    """The typed record of split `fields` with its `is_employee` flag."""
    age = strict_int(field(fields, 3))
    salary = strict_int(field(fields, 5))
    return F.struct(
        field(fields, 1).alias("id"),
        field(fields, 2).alias("name"),
        age.alias("age"),
        field(fields, 4).alias("gender"),
        salary.alias("salary"),
        ((F.size(fields) >= 5) & age.isNotNull() & salary.isNotNull()).alias("is_employee"),
    )


def with_employee(lines: DataFrame, path: str = "path", line: str = "line") -> DataFrame:
    """Add `id`, `name`, `age`, `gender`, `salary` and `is_employee` to every line.

    A line is an employee when it has at least five fields and both age and
    salary are strict 32-bit integers.  Text fields are kept as written.

    The split runs once per line: the record is expanded from a one-element
    array (a generator), which stops Spark from copying the split into every
    filter or aggregate that reads a parsed field.
    """
    keep = [F.col(c) for c in lines.columns]
    fields = lines.select(*keep, employee_fields(path, line).alias("_fields"))
    return fields.select(*keep, F.inline(F.array(_employee_record(F.col("_fields")))))


def parse_employees(lines: DataFrame, keep: tuple[str, ...] = ("path", "line_no")) -> DataFrame:
    """Employee lines only, as `keep` columns plus id, name, age, gender, salary."""
    return with_employee(lines).where(F.col("is_employee")).select(*keep, *EMPLOYEE_COLUMNS)


def strict_employee_rows(lines: DataFrame) -> DataFrame:
    """Employee rows of all non-blank lines, failing the job on any other line.

    The check sits in a filter so that column pruning cannot remove it; the
    error names the path and line number of a malformed line.
    """
    parsed = with_employee(lines).where(strip_cr(F.col("line")) != F.lit(""))
    failure = F.raise_error(
        F.concat(F.lit("malformed employee line at "), F.col("path"), F.lit(":"), F.col("line_no").cast("string"))
    )
    checked = parsed.where(F.when(F.col("is_employee"), F.lit(True)).otherwise(failure.cast("boolean")))
    return checked.select("path", "line_no", *EMPLOYEE_COLUMNS)


def project_fields(lines: DataFrame, positions: tuple[int, ...] = (2, 5), min_fields: int = 5) -> DataFrame:
    """Rewrite each line of `min_fields` or more fields as the chosen fields,
    rejoined with the file's separator. Shorter lines give no row."""
    sep = file_separator("path")
    fields = split_literal(strip_cr(F.col("line")), sep, max(max(positions), min_fields) + 1)
    joined = field(F.col("_fields"), positions[0])
    for p in positions[1:]:
        joined = F.concat(joined, sep, field(F.col("_fields"), p))
    return (
        lines.withColumn("_fields", fields)
        .where(F.size("_fields") >= min_fields)
        .select("path", "line_no", joined.alias("line"))
    )


# How a field of each type must be written; a string may be anything.
FIELD_PATTERNS = {IntegerType(): STRICT_INT_PATTERN, LongType(): STRICT_INT_PATTERN, DateType(): r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"}


def typed_rows(lines: DataFrame, layout: StructType, sep: str = "\t") -> DataFrame:
    """Non-empty lines as `path`, `line_no`, `line`, the columns of `layout` and `problem`.

    The layout's columns are the first fields of a line, in order; more fields are
    ignored.  They may be strings, integers, longs and dates (YYYY-MM-DD).  `problem` is
    null if the line fits, `too_few_fields`, or the name of the first column whose value
    does not fit; with a problem, all columns of the layout are null.
    """
    for column in layout:
        if column.dataType != StringType() and column.dataType not in FIELD_PATTERNS:
            raise ValueError(f"a layout can't have the type {column.dataType.simpleString()} of {column.name}")
    text = strip_cr(F.col("line"))
    split = with_column_once(lines.where(text != "").select("path", "line_no", "line"), "_fields", split_literal(text, sep, len(layout) + 1))
    values = []
    problem = F.when(F.size("_fields") < len(layout), F.lit("too_few_fields"))
    for position, column in enumerate(layout, 1):
        value = field(F.col("_fields"), position)
        if column.dataType in FIELD_PATTERNS:
            value = F.when(value.rlike(FIELD_PATTERNS[column.dataType]), value.try_cast(column.dataType))
            problem = problem.when(value.isNull(), F.lit(column.name))
        values.append(value.alias(column.name))
    typed = with_column_once(split, "_typed", F.struct(F.struct(*values).alias("row"), problem.alias("problem")))
    fits = F.col("_typed.problem").isNull()
    columns = [F.when(fits, F.col("_typed.row")[c.name]).alias(c.name) for c in layout]
    return typed.select("path", "line_no", "line", *columns, "_typed.problem")
