"""Word and term counts over the text and token line tables.

Tokens of text lines are separated by spaces, tabs, line feeds, carriage
returns and form feeds; every other character, vertical tab and no-break
space included, belongs to a token, and tokens are compared exactly.  Comma
tokens drop empty fields and are never trimmed.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.functions import split_tokens
from recordflow.operators import read_text_lines, split_key_value, term_count, top_k_with_rank, with_column_once, word_counts, write_text
from recordflow.operators.joins import broadcast_if_small
from recordflow.operators.tokens import explode_tokens
from recordflow.plans.sql import WHITESPACE_TOKENS_SQL, strip_cr_sql
from recordflow.session import ensure_checkpoint_dir, new_output_dir
from recordflow.sources import read_lines

# The comma token counted by the term jobs.
TERM = "hi"

# Size of the most-frequent-words report.
TOP_WORDS_K = 100

# Share of all tokens from which a word counts as heavy.
HEAVY_SHARE = 0.001

# Words that the summary of heavy words keeps in view; the error of its counts falls as this grows.
TRACKED_WORDS = 65536

# Words reported as the keywords of a file.
KEYWORDS = 10


def _text(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, data_dir, "text_lines")


def _tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, data_dir, "token_lines")


WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest({WHITESPACE_TOKENS_SQL}) AS word FROM text_lines)
GROUP BY word
"""


def word_count_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count every whitespace word of the text files; write `word TAB n` lines in
    UTF-8 byte order of the word, and return them as read back: `word`, `n`."""
    out = out_dir or new_output_dir(spark, "word_count")
    write_text(word_counts(_text(spark, data_dir)), out, ["word", "n"], order_by=["word"])
    word, n = split_key_value()
    return read_text_lines(spark, out).select(word.alias("word"), n.cast("long").alias("n"))


WORD_COUNT_PER_FILE_SQL = f"""
SELECT path, word, count(*)::BIGINT AS n
FROM (SELECT path, unnest({WHITESPACE_TOKENS_SQL}) AS word FROM text_lines)
GROUP BY path, word
"""


def word_count_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word per text file: `path`, `word`, `n`."""
    return word_counts(_text(spark, data_dir), group_by=["path"]).select("path", "word", "n")


WORD_COUNT_BY_ARRIVAL_DAY_SQL = f"""
SELECT day, word, count(*)::BIGINT AS n
FROM (SELECT CAST(timezone('UTC', arrived_at) AS DATE) AS day, unnest({WHITESPACE_TOKENS_SQL}) AS word
      FROM text_lines)
GROUP BY day, word
"""


def word_count_by_arrival_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word per UTC day its file arrived (NULL for bulk-loaded files)."""
    lines = _text(spark, data_dir).withColumn(
        "day", F.date_from_unix_date(F.floor(F.unix_seconds("arrived_at") / F.lit(86400)).cast("int"))
    )
    return word_counts(lines, group_by=["day"]).select("day", "word", "n")


TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM ({WORD_COUNT_SQL})
ORDER BY n DESC, word
LIMIT {TOP_WORDS_K}
"""


def top_words(spark: SparkSession, data_dir: str, k: int = TOP_WORDS_K) -> DataFrame:
    """The `k` most frequent words: `rank` (1-based), `word`, `n`; ties by word in byte order."""
    counts = word_counts(_text(spark, data_dir))
    ranked = top_k_with_rank(counts, [F.col("n").desc(), F.col("word").asc()], k)
    return ranked.select("rank", "word", "n")


def approx_distinct_words(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """One row: an estimate of the distinct words (HyperLogLog++) and the exact token count."""
    return explode_tokens(_text(spark, data_dir)).agg(
        F.approx_count_distinct("word", rsd).cast("long").alias("distinct_words"),
        F.count(F.lit(1)).alias("tokens"),
    )


def approx_heavy_words(spark: SparkSession, data_dir: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Words making up at least `share` of all tokens, with estimated counts.

    One pass keeps a summary of bounded size in every task, so the vocabulary is never
    shuffled.  A count is at most 0.003 % of all tokens too high and never too low.
    """
    top = F.call_function("approx_top_k", F.col("word"), F.lit(math.ceil(2 / share)), F.lit(TRACKED_WORDS))
    summary = explode_tokens(_text(spark, data_dir)).agg(top.alias("top"), F.count(F.lit(1)).alias("total"))
    found = summary.select("total", F.inline("top").alias("word", "n"))
    return found.where(F.col("n") >= F.lit(share) * F.col("total")).select("word", "n")


COMMA_TERM_COUNT_SQL = f"""
SELECT '{TERM}' AS word, n FROM (
  SELECT sum(len(list_filter(string_split({strip_cr_sql('line')}, ','), lambda x: x = '{TERM}')))::BIGINT AS n
  FROM token_lines)
WHERE n > 0
"""


def comma_term_count_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, term: str = TERM) -> DataFrame:
    """Occurrences of the exact comma token `term`; writes `word TAB n` and returns it read back.
    No row when the term never occurs."""
    out = out_dir or new_output_dir(spark, "comma_term_count")
    write_text(term_count(_tokens(spark, data_dir), term), out, ["word", "n"])
    word, n = split_key_value()
    return read_text_lines(spark, out).select(word.alias("word"), n.cast("long").alias("n"))


TERM_COUNT_PER_FILE_SQL = f"""
SELECT path, n FROM (
  SELECT path, sum(len(list_filter(string_split({strip_cr_sql('line')}, ','), lambda x: x = '{TERM}')))::BIGINT AS n
  FROM token_lines GROUP BY path)
WHERE n > 0
"""


def term_count_per_file(spark: SparkSession, data_dir: str, term: str = TERM) -> DataFrame:
    """Per token file with at least one match, the number of exact `term` tokens: `path`, `n`."""
    return term_count(_tokens(spark, data_dir), term, group_by=["path"]).select("path", "n")


COMMA_TOKEN_COUNTS_SQL = f"""
SELECT token, count(*)::BIGINT AS n
FROM (SELECT unnest(list_filter(string_split({strip_cr_sql('line')}, ','), lambda x: x <> '')) AS token FROM token_lines)
GROUP BY token
"""


def comma_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every distinct comma token: `token`, `n`."""
    return word_counts(_tokens(spark, data_dir), delimiters=",", token="token")


TEXT_FILE_KEYWORDS_SQL = f"""
WITH counts AS (SELECT path, word, count(*)::BIGINT AS n
                FROM (SELECT path, unnest({WHITESPACE_TOKENS_SQL}) AS word FROM text_lines) GROUP BY ALL),
spread AS (SELECT word, count(*)::BIGINT AS files FROM counts GROUP BY word),
scored AS (SELECT *, n * ln((SELECT count(DISTINCT path) FROM text_lines) / files) AS score FROM counts JOIN spread USING (word))
SELECT path, row_number() OVER (PARTITION BY path ORDER BY round(score, 9) DESC, word)::INT AS rank, word, n, files, score
FROM scored QUALIFY rank <= {KEYWORDS}
"""


def text_file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words of each file that are frequent there and rare in other files."""
    lines = read_lines(spark, data_dir, "text_lines")
    n_files = lines.select("path").distinct().count()
    counts = word_counts(lines, group_by=["path"])
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    scored = counts.join(spread, "word").withColumn("score", F.col("n") * F.log(F.lit(n_files) / F.col("files")))
    best = Window.partitionBy("path").orderBy(F.round("score", 9).desc(), "word")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= KEYWORDS).select("path", "rank", "word", "n", "files", "score")


# Size of the collocation report, and the decimals to which scores are told apart.
COLLOCATIONS_K = 100
SCORE_DECIMALS = 6

WORD_COLLOCATIONS_SQL = f"""
WITH tokens AS (SELECT {WHITESPACE_TOKENS_SQL} AS w FROM text_lines),
pairs AS (SELECT unnest(w[:-2]) AS first, unnest(w[2:]) AS second FROM tokens WHERE len(w) > 1),
counted AS (SELECT first, second, count(*) AS n FROM pairs GROUP BY ALL),
margins AS (
  SELECT *, (sum(n) OVER (PARTITION BY first))::DOUBLE AS a, (sum(n) OVER (PARTITION BY second))::DOUBLE AS b, (sum(n) OVER ())::DOUBLE AS t
  FROM counted),
cells AS (
  SELECT *, [[n, a * b / t], [a - n, a * (t - b) / t], [b - n, (t - a) * b / t], [t - a - b + n, (t - a) * (t - b) / t]] AS c
  FROM margins WHERE n > a * b / t),
scored AS (SELECT first, second, n, 2 * list_sum(list_transform(c, lambda x: CASE WHEN x[1] > 0 THEN x[1] * ln(x[1] / x[2]) ELSE 0 END)) AS score FROM cells)
SELECT row_number() OVER (ORDER BY round(score, {SCORE_DECIMALS}) DESC, first, second)::INTEGER AS rank, first, second, n::BIGINT AS n, score
FROM scored ORDER BY rank LIMIT {COLLOCATIONS_K}
"""


def collocations(lines: DataFrame, k: int = COLLOCATIONS_K) -> DataFrame:
    """The `k` pairs of neighbouring words with the highest log-likelihood ratio: `rank`, `first`, `second`, `n`, `score`.

    Only pairs that stand together more often than chance would have it take part.  Scores
    that agree to six decimals are ties, which rank by the words.
    """
    words = with_column_once(lines.select("line"), "w", split_tokens("line")).where(F.size("w") > 1)
    n_pairs = F.size("w") - 1
    pairs = words.select(F.inline(F.arrays_zip(F.slice("w", F.lit(1), n_pairs).alias("first"), F.slice("w", F.lit(2), n_pairs).alias("second"))))
    pairs = pairs.toDF("first", "second").select(F.concat_ws(" ", "first", "second").alias("pair"))  # one text takes less room in a shuffle than two
    counted = pairs.groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    word = lambda at: F.substring_index("pair", " ", at)  # no word holds a space
    ensure_checkpoint_dir(lines.sparkSession)
    counted = counted.select(word(1).alias("first"), word(-1).alias("second"), "n").checkpoint()  # read for the words' totals and for the pairs
    total = lambda place: F.sum(F.when(F.col("place") == place, F.col("n")))
    places = counted.unpivot("n", ["first", "second"], "place", "word")
    totals = places.groupBy("word").agg(total("first").alias("a"), total("second").alias("b")).checkpoint()  # measured, then joined for both words
    margin = lambda place, name: broadcast_if_small(totals.dropna(subset=[name]).select(F.col("word").alias(place), F.col(name).cast("double")))
    known = counted.join(margin("first", "a"), "first").join(margin("second", "b"), "second")
    n, a, b, t = F.col("n"), F.col("a"), F.col("b"), F.lit(float(totals.agg(F.sum("a")).first()[0] or 0))
    cells = ((n, a * b / t), (a - n, a * (t - b) / t), (b - n, (t - a) * b / t), (t - a - b + n, (t - a) * (t - b) / t))
    score = 2 * sum((F.when(seen > 0, seen * F.log(seen / chance)).otherwise(0.0) for seen, chance in cells), F.lit(0.0))
    scored = known.where(n > a * b / t).select("first", "second", "n", score.alias("score"))
    ranked = top_k_with_rank(scored, [F.round("score", SCORE_DECIMALS).desc(), F.col("first"), F.col("second")], k)
    return ranked.select("rank", "first", "second", "n", "score")


def word_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 pairs of neighbouring words that belong together most clearly."""
    return collocations(_text(spark, data_dir))
