"""Small made-up documents that every operator of the package has to cope with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, _measured string"

PROSE = (
    "The old mill stands by the river and turns slowly in spring. Nobody has lived there for years, yet the garden "
    "still grows beans, pears and a row of tall sunflowers along the wall. Children from the village walk past it on "
    "their way to school and count the birds on its roof. In winter the wheel freezes and the whole valley is quiet.\n"
)

TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "one two",
    PROSE,
    PROSE,
    PROSE + "One more line ends this copy.",
    PROSE.replace("river", "stream"),
    "héllo wörld — наука и жизнь 日本語のテキスト 🙂 İstanbulK",
    "a b c a b c a b c\n\nsame line\nsame line\n same line\n",
    "### $$$ %%% | | | <> &&& ***",
    "x" * 5000,
    ("word " * 3 + "\n") * 4000,
    PROSE * 40,
]


def odd_documents(spark: SparkSession) -> DataFrame:
    """Nulls in every column, empty and very long texts, repeated rows, and columns whose names clash with added ones."""
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}", len(t or ""), "clash", "clash") for i, t in enumerate(TEXTS)]
    rows += [(5, PROSE, "en", None, None, None, None), (None, PROSE, None, None, None, None, None), (None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)
