"""From raw documents to training sequences.

Each stage takes the documents that its predecessor left, as a table, and its result
is written and read again, so a lost executor never repeats an earlier stage.

1. quality: documents that break a quality rule go; the others are numbered.
2. near_duplicates: of each class of near duplicates the document with the smallest id stays,
   and of several with that id, or of documents without one, the first by number.
3. secrets: credentials and keys in the texts are replaced by a mark.
4. mixture: sources are mixed to their target weights; a document is repeated or left out as a whole.
5. packing: documents are tokenised and packed into sequences of 2048 tokens.

`run` returns the sequences.  The tokenizer's folder is the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from recordflow.llm.jaccard import near_duplicates
from recordflow.llm.mixing import mix_sources
from recordflow.llm.packing import document_pieces, packed, sequences
from recordflow.llm.quality import apply_quality_rules
from recordflow.llm.secrets import redacted, scan_versions
from recordflow.llm.storage import written
from recordflow.llm.text_block import with_text_columns
from recordflow.operators.joins import broadcast_if_small
from recordflow.session import new_output_dir
from recordflow.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that pass all quality rules, and `row`, a number of their own, which holds once they are written."""
    return apply_quality_rules(docs.select(*COLUMNS)).where("kept").select(*COLUMNS, F.monotonically_increasing_id().alias("row"))


def near_duplicate_classes(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class whose five-word runs are 80 % the same.  Ids may repeat or be null, so `row` tells documents apart."""
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    classes = written(near_duplicates(docs.select(place.alias("place"), "text"), "place", words=5, least=80), "near-duplicates")
    gone = classes.where(F.col("place.row") != F.col("component_id.row")).select("place.row")
    return docs.join(broadcast_if_small(gone), "row", "left_anti").select(*COLUMNS)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, their secrets replaced by a mark."""
    found = scan_versions(docs.select(*COLUMNS), new_output_dir(spark, "secret-ledger"))
    clean = found.withColumn("text", redacted(F.col("text"), F.col("secrets")))
    length = F.when(F.size("secrets") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return clean.withColumn("n_chars", length).select(*COLUMNS)


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mix of sources at weights 1, 2, 3, ... takes them."""
    sized = with_text_columns(docs.select(*COLUMNS), "text", lambda block: {"size": block.n_words}, StructType([StructField("size", LongType())]))
    mixed = mix_sources(sized).where(F.col("copies") > 0)
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))).select(*COLUMNS)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences: `sequence_id`, `n_tokens`, `doc_ids`, `input_ids`."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return sequences(packed(document_pieces(docs.select("doc_id", "text"), ranks, keep_ids=True)))


STAGES = [
    ("quality rules", quality),
    ("n-gram Jaccard join", near_duplicate_classes),
    ("secret scans", secrets),
    ("mixing sources to target weights", mixture),
    ("best-fit packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn over the documents of `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "corpus-" + name.replace(" ", "-"))
    return docs
