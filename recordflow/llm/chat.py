"""Conversations as training text, with typed content parts.

A turn's content is a list of parts: text, an image, an audio clip or a document.  A
`PartVisitor` turns each part into template text.  Text is escaped; an attachment becomes
a placeholder, and its reference and the number of tokens that the placeholder expands to
are recorded in the same order.  The template's marks all begin with `<|`, which escaping
keeps out of texts, so a text can't end its turn or speak for another role:

    <|turn|>user<|says|>What is this?<|image|><|turn|>assistant<|says|>A mill.

`<|` in a text is written `<\\|`, and every further backslash between the two is kept and
one added, so `unescaped` gives every text back.  Only DataFrame functions are used.

Defined cases: a null text is empty, a null role or unknown kind of part too; null content
is an empty turn; turns follow their number, null last, then role and content, and equal
rows are turns of their own; an empty table gives an empty result; columns besides the key,
turn, role and content are left out.  A conversation is one value of at most 2 GB.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.llm.text_block import unused_name

TURN, SAYS = "<|turn|>", "<|says|>"

#: One content part.  `amount` is an image's pixels, a clip's seconds or a document's pages.
PARTS = "array<struct<kind:string,text:string,reference:string,amount:double>>"


def escaped(text: Column) -> Column:
    """`text` without `<|`."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def text_part(text: Column) -> Column:
    """Plain text as the only part of a turn."""
    nothing = F.lit(None).cast("string")
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), nothing.alias("reference"), F.lit(None).cast("double").alias("amount")))


class PartVisitor:
    """What each kind of part becomes: template text, and for attachments the tokens they expand to.

    Override a method to change a kind; a method named like a new kind, listed in `kinds`, adds one.
    """

    kinds: tuple[str, ...] = ("text", "image", "audio", "document")
    pixels_per_token = 28 * 28
    tokens_per_second = 25
    tokens_per_page = 800

    def text(self, part: Column) -> tuple[Column, Column | None]:
        return escaped(F.coalesce(part["text"], F.lit(""))), None

    def image(self, part: Column) -> tuple[Column, Column | None]:
        return F.lit("<|image|>"), F.ceil(part["amount"] / self.pixels_per_token)

    def audio(self, part: Column) -> tuple[Column, Column | None]:
        return F.lit("<|audio|>"), F.ceil(part["amount"] * self.tokens_per_second)

    def document(self, part: Column) -> tuple[Column, Column | None]:
        return F.lit("<|document|>"), F.ceil(part["amount"] * self.tokens_per_page)

    def visit(self, part: Column) -> Column:
        """A struct of `written`, `kind`, `reference` and `tokens`; `tokens` is null for text and at least 1 for others."""
        written, tokens = F.lit(""), F.lit(None).cast("long")
        for kind in self.kinds:
            text, size = getattr(self, kind)(part)
            written = F.when(part["kind"] == kind, text).otherwise(written)
            if size is not None:
                tokens = F.when(part["kind"] == kind, F.greatest(size.cast("long"), F.lit(1).cast("long"))).otherwise(tokens)
        return F.struct(written.alias("written"), part["kind"].alias("kind"), part["reference"].alias("reference"), tokens.alias("tokens"))


def format_conversations(
    turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", content: str = "content",
    learned: Sequence[str] = ("assistant",), visitor: PartVisitor | None = None,
) -> DataFrame:
    """One row per conversation: `key` and

    - `formatted`: the whole text;
    - `loss`: the stretches to learn from, what the roles `learned` say: array of (start, end), code points, end exclusive;
    - `attachments`: (kind, reference, tokens) of each placeholder in order;
    - `n_turns`.

    `content` has the type `PARTS`.
    """
    visitor = visitor or PartVisitor()
    name = F.coalesce(F.col(f"`{role}`"), F.lit(""))
    parts = F.transform(F.coalesce(F.col(f"`{content}`").cast(PARTS), F.array().cast(PARTS)), visitor.visit)
    head = F.concat(F.lit(TURN), escaped(name), F.lit(SAYS))
    said = turns.select(
        F.col(f"`{key}`").alias("key"), F.col(f"`{turn}`").alias("turn"), name.alias("role"), head.alias("head"), parts.alias("parts")
    ).select(
        "key", "turn", "role", "head",
        F.array_join("parts.written", "").alias("body"),
        F.transform(F.filter("parts", lambda p: p["tokens"].isNotNull()), lambda p: F.struct(p["kind"], p["reference"], p["tokens"])).alias("attachments"),
    )
    in_order = Window.partitionBy("key").orderBy(F.col("turn").asc_nulls_last(), "role", "body", "attachments")
    before = F.sum(F.length("head") + F.length("body")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    start = F.coalesce(before, F.lit(0)) + F.length("head")
    placed = said.select("key", "role", "head", "body", "attachments", F.row_number().over(in_order).alias("place"), start.alias("start"))
    one = F.struct(
        "place",
        F.concat("head", "body").alias("text"),
        F.when(F.col("role").isin(*learned), F.struct(F.col("start").alias("start"), (F.col("start") + F.length("body")).alias("end"))).alias("loss"),
        "attachments",
    )
    every = unused_name(turns, "every")
    return (
        placed.groupBy("key")
        .agg(F.array_sort(F.collect_list(one)).alias(every))
        .select(
            F.col("key").alias(key),
            F.array_join(F.col(every)["text"], "").alias("formatted"),
            F.filter(F.col(every)["loss"], lambda s: s.isNotNull()).alias("loss"),
            F.flatten(F.col(every)["attachments"]).alias("attachments"),
            F.size(every).cast("long").alias("n_turns"),
        )
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: array of (role, text), placeholders left as they are."""
    pieces = F.split(formatted, r"<\|turn\|>")
    halves = F.transform(F.slice(pieces, F.lit(2), F.size(pieces) - 1), lambda p: F.split(p, r"<\|says\|>"))
    return F.transform(halves, lambda h: F.struct(unescaped(h[0]).alias("role"), unescaped(h[1]).alias("text")))


def learned_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, without anything between the stretches."""
    return F.array_join(F.transform(loss, lambda s: unescaped(formatted.substr(s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int")))), "")
