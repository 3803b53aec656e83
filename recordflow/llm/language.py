"""Language identification with bit-sliced Bloom filters of n-grams.

The model holds which languages use which runs of four letters (spaces at word
ends included).  It is one table of language bitmasks: an n-gram sets its language's
bit in the slots its hashes name, and reading an n-gram takes the AND of these slots,
which yields all languages that contain it at once.  A text's n-grams are counted by
language; each count is corrected for the hits that a filter as full as that
language's gives by chance, and the largest corrected share decides.

An n-gram belongs to a language if it makes up at least `least_share` of the
language's n-grams and is not much rarer there than elsewhere, so at most
1 / least_share n-grams a language reach the driver.

Defined cases: a null text, or one without a letter, is `und` with score 0, and so
is every text if nothing was learned; ties go to the language learned from most
text; an empty table gives an empty result; columns named like added ones are
replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from recordflow.llm.storage import written
from recordflow.llm.text_block import TextBlock, mixed, text_blocks, unused_name, with_text_columns

UNKNOWN = "und"
_LETTER = np.zeros(256, dtype=bool)
_LETTER[97:123] = True
_LETTER[128:] = True


def ngrams(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """All runs of four bytes of the letters of lower-cased texts, one space between words: n-gram, document."""
    letter = _LETTER[block.data]
    first = np.zeros(len(block.data) + 1, dtype=bool)
    first[block.starts] = True
    kept = letter | np.concatenate([[False], letter[:-1]]) | first[:-1]  # of several separators, the first one
    data = np.where(letter, block.data, np.uint8(32))[kept].astype(np.uint32)
    docs = np.repeat(np.arange(len(block), dtype=np.int32), block.count_in_documents(kept))
    if len(data) < 4:
        return np.zeros(0, dtype=np.uint32), np.zeros(0, dtype=np.int32)
    grams = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
    inside = docs[:-3] == docs[3:]
    return grams[inside], docs[:-3][inside]


@dataclass(frozen=True)
class LanguageFilter:
    """`slots[i, w]` has the bits of languages 64 w .. 64 w + 63; `chance` is each language's rate of false hits."""

    languages: tuple[str, ...]
    slots: np.ndarray
    chance: np.ndarray
    hashes: int

    @classmethod
    def built(cls, languages: tuple[str, ...], grams: list[np.ndarray], hashes: int = 2, slots_per_gram: int = 16) -> LanguageFilter:
        most = max((len(g) for g in grams), default=0)
        size = 1 << max(10, (slots_per_gram * most).bit_length())
        slots = np.zeros((size, -(-max(1, len(languages)) // 64)), dtype=np.uint64)
        filled = np.zeros(len(languages))
        for i, own in enumerate(grams):
            bit = np.uint64(1 << (i % 64))
            for at in cls._places(own, hashes, size):
                slots[at, i // 64] |= bit
            filled[i] = ((slots[:, i // 64] & bit) != 0).mean()
        return cls(languages, slots, filled**hashes, hashes)

    @staticmethod
    def _places(grams: np.ndarray, hashes: int, size: int) -> Iterator[np.ndarray]:
        value = mixed(grams.astype(np.uint64) + np.uint64(1))
        for i in range(hashes):
            yield ((value >> np.uint64(32 * i % 64)) & np.uint64(size - 1)).astype(np.int64)

    def shares(self, block: TextBlock) -> np.ndarray:
        """Per document and language, the corrected share of n-grams that the language contains."""
        grams, docs = ngrams(block)
        total = np.maximum(np.bincount(docs, minlength=len(block)), 1)
        found = None
        for at in self._places(grams, self.hashes, len(self.slots)):
            found = self.slots[at] if found is None else found & self.slots[at]
        out = np.zeros((len(block), len(self.languages)))
        for i in range(len(self.languages)):
            hit = (found[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)
            out[:, i] = np.bincount(docs[hit.astype(bool)], minlength=len(block)) / total
        return np.clip((out - self.chance) / np.maximum(1 - self.chance, 1e-9), 0, 1)


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", least_share: float = 1e-5, relative: float = 0.1) -> LanguageFilter:
    """The filter of all non-null languages of `labelled`, from all of its texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, tuple[np.ndarray, np.ndarray]] = {}  # distinct n-grams only
        for batch in batches:
            languages = np.array(batch.column("lang").to_pylist(), dtype=object)
            for first, end, block in text_blocks(batch.column("text"), 1 << 22):
                for name in set(languages[first:end]):
                    grams, times = np.unique(ngrams(block.take(np.flatnonzero(languages[first:end] == name)))[0], return_counts=True)
                    if name in seen:
                        every = np.concatenate([seen[name][0], grams])
                        grams, where = np.unique(every, return_inverse=True)
                        times = np.bincount(where, np.concatenate([seen[name][1], times]), len(grams)).astype(np.int64)
                    seen[name] = grams, times
        for name, (grams, times) in seen.items():
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(times.astype(np.int64))], ["lang", "gram", "n"])

    known = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    lowered = known.select(F.lower(F.col(f"`{text}`")).alias("text"), F.col(f"`{lang}`").alias("lang"))
    counts = lowered.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counts = written(counts, "ngram-counts")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    common = counts.join(totals, "lang").withColumn("share", F.col("n") / F.col("total")).where(F.col("share") >= least_share)
    most = common.groupBy("gram").agg(F.max("share").alias("most"))
    chosen = common.join(most, "gram").where(F.col("share") >= relative * F.col("most"))
    found = chosen.groupBy("lang", "total").agg(F.collect_list("gram").alias("grams")).orderBy(F.col("total").desc(), "lang").collect()
    return LanguageFilter.built(tuple(r["lang"] for r in found), [np.array(r["grams"], dtype=np.int64).astype(np.uint32) for r in found])


def with_language(docs: DataFrame, model: LanguageFilter, text: str = "text") -> DataFrame:
    """`docs` with `lang_pred` and `score`, the corrected share of its n-grams that the language contains."""
    lowered, place = unused_name(docs, "lowered"), unused_name(docs, "place")

    def decide(block: TextBlock) -> dict[str, np.ndarray]:
        shares = model.shares(block)
        return {place: shares.argmax(axis=1), "score": shares.max(axis=1)}

    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    letters = docs.withColumn(lowered, F.when(F.col(f"`{text}`").rlike(r"\p{L}"), F.lower(F.col(f"`{text}`"))))
    judged = with_text_columns(letters, lowered, decide, StructType([StructField(place, LongType()), StructField("score", DoubleType())]))
    name = F.element_at(F.array(*[F.lit(n) for n in model.languages]), (F.col(place) + 1).cast("int"))
    known = F.col(lowered).isNotNull()
    return judged.withColumns({"lang_pred": F.when(known, name).otherwise(F.lit(UNKNOWN)), "score": F.when(known, F.col("score")).otherwise(F.lit(0.0))}).drop(lowered, place)
