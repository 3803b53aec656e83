"""The operators of this package applied to the tables of a data folder.

Each function takes the session and the folder that holds `documents.parquet`
and `embeddings.parquet`, works on every row, and returns one digest row per
document, piece or hit.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from recordflow.llm.chat import format_conversations, learned_text, read_turns, text_part
from recordflow.llm.jaccard import near_duplicates
from recordflow.llm.language import learn_languages, with_language
from recordflow.llm.licenses import LICENSE_NAMES, LICENSE_TEXTS, with_licenses
from recordflow.llm.lines import without_repeated_lines
from recordflow.llm.mixing import mix_sources
from recordflow.llm.packing import document_pieces, packed
from recordflow.llm.periodic import with_runs
from recordflow.llm.phrases import best_phrases
from recordflow.llm.quality import apply_quality_rules
from recordflow.llm.repeats import without_repeats
from recordflow.llm.secrets import scan_versions
from recordflow.llm.storage import written
from recordflow.llm.text_block import with_text_columns
from recordflow.llm.top_k import exact_top_k
from recordflow.session import new_output_dir
from recordflow.sources.tables import read_table


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether the rule cascade keeps it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    report = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return apply_quality_rules(docs, report=report).select("doc_id", *report, failed.alias("base_failed"), "kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources at weights 1, 2, 3, ... takes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    sized = with_text_columns(docs, "text", lambda block: {"size": block.n_words}, StructType([StructField("size", LongType())]))
    sizes = written(sized.select("doc_id", "source", "size"), "document-sizes")
    return mix_sources(sizes).select("doc_id", "size", "source_size", "target", "taken")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the three basic kinds, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = scan_versions(docs, new_output_dir(spark, "secret-ledger")).drop("text")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    basic = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(joined(basic), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence of 2048 tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pieces = document_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return packed(pieces.drop("ids")).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence names in every document, and the labels of all licences that names or passages point to."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = with_licenses(docs, templates=LICENSE_NAMES + LICENSE_TEXTS)
    label = F.array(*[F.lit(t.label) for t in LICENSE_NAMES + LICENSE_TEXTS])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: F.element_at(label, s["template"] + 1)))), ",")
    names = F.filter("licenses", lambda s: s["template"] < len(LICENSE_NAMES))
    place = lambda end: end(F.transform(names, lambda s: s["start"])).cast("long")
    return found.select(
        "doc_id",
        "n_words",
        F.size(names).cast("long").alias("n_base"),
        place(F.array_min).alias("first_word"),
        place(F.array_max).alias("last_word"),
        labels(names).alias("base_labels"),
        labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda s: s["share"])), F.lit(0.0)).alias("score"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a fifth of them, chosen by id, is held out from learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False)))
    model = learn_languages(docs.where(~F.col("held_out")))
    return with_language(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's class of near duplicates: 90 % of their three-word runs are the same, directly or in a chain."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicates(docs, words=3, least=90)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others, by inner product."""
    return exact_top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the strings of 200 bytes that stand anywhere else."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = without_repeats(docs, length=200)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_line_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without lines that stand in an earlier place, and where it stood."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return without_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", "kept_spans", "kept")


def language_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's 2000 phrases whose words belong together most clearly."""
    return best_phrases(read_table(spark, data_dir, "documents").select("text", "lang"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Every conversation formatted for training, then read back: digests of its turns and of what is learned from."""
    turns = conversations.select("conv_id", "turn", "role", text_part(F.col("text")).alias("content"))
    found = format_conversations(turns)
    lines = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = found.select("conv_id", "n_turns", "formatted", F.array_join(lines, "").alias("turns"), learned_text(F.col("formatted"), F.col("loss")).alias("learned"))
    return read.select(
        "conv_id",
        "n_turns",
        F.sha2("turns", 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def document_runs(docs: DataFrame) -> DataFrame:
    """The longest run of repeated words in every document, and digests of all runs and of the text without them."""
    found = with_runs(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r.alias("run"))))["run"]
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    digests = found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        longest.alias("longest"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
    exponent = F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli")
    return digests.select("doc_id", "n_runs", "longest.start", "longest.length", "longest.period", exponent, "runs_sha256", "collapsed_sha256")
