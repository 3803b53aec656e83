"""Jobs over whole landing feeds: daily files, column profiles and pseudonymised copies."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.functions import split_literal, strip_cr
from recordflow.functions.text import STRICT_INT_PATTERN
from recordflow.operators import file_fingerprints, file_separator, resent_files
from recordflow.operators.joins import broadcast_if_small
from recordflow.plans.feeds import FEED_TABLES, business_date
from recordflow.plans.sql import PROBES_CTE, strip_cr_sql
from recordflow.session import ensure_checkpoint_dir, new_output_dir
from recordflow.sources import PROBES_META_PATH, read_lines, read_table, sidecar_delimiter
from recordflow.sources.text_folder import read_text_folder

_GROUP = ("feed", "day", "ending")

DAILY_LANDING_FILES_SQL = f"""
WITH landed AS ({" UNION ALL ".join(f"SELECT path, line_no, line FROM {t}" for t in FEED_TABLES)}),
files AS (
  SELECT path, regexp_extract(path, '^/landing/([^/]+)/', 1) AS feed, regexp_extract(path, '/dt=([0-9-]{{10}})/', 1)::DATE AS day,
         regexp_extract(path, '[.]([^.]*)$', 1) AS ending, count(*) AS n, string_agg(line, chr(10) ORDER BY line_no) AS body
  FROM landed GROUP BY path),
kept AS (SELECT * FROM files QUALIFY row_number() OVER (PARTITION BY feed, day, ending, n, body ORDER BY path) = 1),
placed AS (
  SELECT *, coalesce(sum(n) OVER (PARTITION BY feed, day, ending ORDER BY path ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM kept)
SELECT feed, day, ending, (before + line_no)::BIGINT AS line_no, line FROM landed JOIN placed USING (path)
"""


def daily_landing_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the small files of each feed, business day and ending into one text file; returns the files read back.

    Files follow each other by path, lines keep every byte, and a file is left out if an
    earlier one of the same feed, day and ending has the same lines.  Where a file's lines
    go is worked out from line counts, so only writing moves them.
    """
    out = out_dir or new_output_dir(spark, "daily_landing_files")
    lines = reduce(DataFrame.union, [read_lines(spark, data_dir, t).select("path", "line_no", "line") for t in FEED_TABLES])
    ensure_checkpoint_dir(spark)
    prints = file_fingerprints(lines).checkpoint()  # read for the line counts and for the re-sent files
    files = prints.select("path", F.col("lines").alias("n")).join(resent_files(lines, prints).select("path", "original_path"), "path", "left")
    named = files.select(
        "path",
        "n",
        F.coalesce("original_path", "path").alias("content"),
        F.regexp_extract("path", "^/landing/([^/]+)/", 1).alias("feed"),
        business_date("path").alias("day"),
        F.substring_index("path", ".", -1).alias("ending"),
    )
    first = named.withColumn("first", F.min("path").over(Window.partitionBy(*_GROUP, "content"))).where(F.col("path") == F.col("first"))
    earlier = Window.partitionBy(*_GROUP).orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    placed = first.select("path", *_GROUP, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = placed.checkpoint()  # a row per file; measured first, then joined
    merged = lines.join(broadcast_if_small(placed), "path").select(*_GROUP, (F.col("before") + F.col("line_no")).alias("place"), "line")
    ordered = merged.repartition(*_GROUP).sortWithinPartitions(*_GROUP, "place")
    ordered.select(*_GROUP, "line").write.mode("errorifexists").option("lineSep", "\n").partitionBy(*_GROUP).text(out)
    part = lambda name: F.url_decode(F.regexp_extract("path", f"/{name}=([^/]*)/", 1))
    return read_text_folder(spark, out).select(part("feed").alias("feed"), F.to_date(part("day")).alias("day"), part("ending").alias("ending"), "line_no", "line")


FEED_COLUMN_PROFILE_SQL = f"""
WITH {PROBES_CTE},
split AS (
  SELECT 'emp' AS feed, {strip_cr_sql('line')} AS text, CASE WHEN ends_with(path, '.tsv') THEN chr(9) WHEN ends_with(path, '.csv') THEN ',' END AS sep FROM emp_lines
  UNION ALL SELECT 'staff', {strip_cr_sql('line')}, chr(9) FROM staff_lines
  UNION ALL SELECT 'records', {strip_cr_sql('line')}, ',' FROM record_lines
  UNION ALL SELECT 'probes', {strip_cr_sql('line')}, d FROM probe_lines, probe_delim),
fields AS (SELECT feed, string_split(text, sep) AS fs FROM split WHERE text <> '' AND sep IS NOT NULL),
cells AS (SELECT feed, unnest(range(1, len(fs) + 1)) AS position, unnest(fs) AS value FROM fields),
counted AS (SELECT feed, position, value, count(*) AS n FROM cells GROUP BY ALL),
top AS (SELECT * FROM counted WHERE value <> '' QUALIFY row_number() OVER (PARTITION BY feed, position ORDER BY n DESC, value) = 1)
SELECT c.feed, c.position::INTEGER AS position, coalesce(sum(c.n) FILTER (WHERE c.value <> ''), 0)::BIGINT AS filled,
       coalesce(sum(c.n) FILTER (WHERE c.value = ''), 0)::BIGINT AS empty,
       coalesce(sum(c.n) FILTER (WHERE regexp_full_match(c.value, '[+-]?[0-9]+')), 0)::BIGINT AS integers,
       count(*) FILTER (WHERE c.value <> '')::BIGINT AS distinct_values, max(length(c.value))::INTEGER AS max_length,
       any_value(t.value) AS top_value, coalesce(any_value(t.n), 0)::BIGINT AS top_lines
FROM counted c LEFT JOIN top t ON c.feed = t.feed AND c.position = t.position GROUP BY c.feed, c.position
"""


def column_profile(cells: DataFrame, by: tuple[str, ...] = ("feed", "position")) -> DataFrame:
    """What the values of each column look like; `cells` has a row per field with `value`.

    Equal values are counted first, so a value that fills a column is one row a task.
    """
    values = cells.groupBy(*by, "value").agg(F.count(F.lit(1)).alias("n"))
    filled = F.col("value") != F.lit("")
    total = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0)).alias
    top = F.min(F.when(filled, F.struct((-F.col("n")).alias("n"), "value")))
    profile = values.groupBy(*by).agg(
        total(filled)("filled"),
        total(~filled)("empty"),
        total(F.col("value").rlike(STRICT_INT_PATTERN))("integers"),
        F.count(F.when(filled, 1)).alias("distinct_values"),
        F.max(F.length("value")).alias("max_length"),
        top.alias("_top"),
    )
    return profile.withColumns({"top_value": F.col("_top.value"), "top_lines": F.coalesce(-F.col("_top.n"), F.lit(0))}).drop("_top")


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every field position of the delimited feeds: how often it is filled, empty and an integer, and its values."""
    probe_sep = sidecar_delimiter(read_table(spark, data_dir, "cache_lines"), PROBES_META_PATH)
    feeds: list[tuple[str, str, str | Column]] = [
        ("emp", "emp_lines", file_separator("path")),
        ("staff", "staff_lines", "\t"),
        ("records", "record_lines", ","),
        ("probes", "probe_lines", probe_sep),
    ]
    text = strip_cr(F.col("line"))
    cells = [
        read_lines(spark, data_dir, table).where(text != "").select(F.lit(feed).alias("feed"), F.posexplode(split_literal(text, sep)).alias("at", "value"))
        for feed, table, sep in feeds
    ]
    return column_profile(reduce(DataFrame.union, cells).select("feed", (F.col("at") + 1).alias("position"), "value"))


def pseudonym(value: Column, secret: bytes, kind: str) -> Column:
    """A keyed digest (HMAC-SHA-256, cut to 128 bits) of `value`: `x` and 32 hexadecimal digits; null stays null.

    Equal values of one `kind` have equal pseudonyms, and without the secret nobody can test a guess.
    """
    key = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    message = F.concat(F.lit(kind + ":"), value).cast("binary")
    digest = F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)
    return F.concat(F.lit("x"), F.substring(digest, 1, 32))


def pseudonymised_feeds(spark: SparkSession, data_dir: str, secret: bytes, out_dir: str | None = None) -> DataFrame:
    """The employee and staff lines with pseudonyms for ids and names, the same in both feeds.

    Returns `path`, `line_no`, `id`, `name` and `rest`, all text behind the second separator.
    Header lines (`id`, `name`) stay, absent parts are null.  The lines are also written as
    text, in their order, in one folder per file: `feed=emp/dt=2026-01-01/file=<name>`
    for `/landing/emp/dt=2026-01-01/<name>`.  The secret is part of the query plan, so keep Spark's
    event logs as private as the secret.
    """
    if not secret:
        raise ValueError("a secret is needed")
    out = out_dir or new_output_dir(spark, "pseudonymised_feeds")
    lines = reduce(DataFrame.union, [read_lines(spark, data_dir, t).select("path", "line_no", "line") for t in ("emp_lines", "staff_lines")])
    separator = F.coalesce(file_separator("path"), F.lit("\t"))
    fields = lines.select("path", "line_no", separator.alias("sep"), F.split(strip_cr(F.col("line")), separator, 3).alias("f"))
    header = F.coalesce((F.get("f", 0) == "id") & (F.get("f", 1) == "name"), F.lit(False))
    hidden = lambda at, kind: F.when(header, F.get("f", at)).otherwise(pseudonym(F.get("f", at), secret, kind))
    replaced = lambda at, kind: F.when(F.get("f", at) == "", F.lit("")).otherwise(hidden(at, kind)).alias(kind)
    rows = fields.select("path", "line_no", "sep", replaced(0, "id"), replaced(1, "name"), F.get("f", 2).alias("rest"))

    named = {"feed": F.regexp_extract("path", "^/landing/([^/]+)/", 1), "dt": business_date("path"), "file": F.substring_index("path", "/", -1)}
    parts = [F.coalesce(F.concat("sep", c), F.lit("")) for c in ("name", "rest")]
    text = rows.select(*[c.alias(n) for n, c in named.items()], "line_no", F.concat("id", *parts).alias("line"))
    text = text.repartition(*named).sortWithinPartitions(*named, "line_no").select(*named, "line")
    text.write.mode("errorifexists").option("lineSep", "\n").partitionBy(*named).text(out)
    return rows.drop("sep")
