"""Incremental secret scans over the versions of files.

Every text is addressed by its content (SHA-256), whatever path, commit or row it
stands in.  A ledger in a shared folder records which contents were scanned by
which version of which rule, with the spans found.  `scan_versions` reads only
contents and rules whose pair is not in the ledger yet, appends what it finds, and
joins the findings of the ledger back to all rows.  A changed pattern is a new
version of its rule, so it scans everything again and leaves the other rules alone.

Defined cases: null counts as an empty text and has no secrets; equal texts are
scanned once and all get the findings; contents that two jobs scanned at the same time
have each finding once; an empty table gives an empty result; a
column named `secrets` is replaced.  Spans count code points, end exclusive.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.llm.text_block import unused_name
from recordflow.operators.joins import broadcast_if_small

SPANS = "array<struct<rule:string,start:int,end:int>>"
LEDGER_SCHEMA = f"content binary, rules array<string>, spans {SPANS}"


@dataclass(frozen=True)
class SecretRule:
    """Matches of `pattern`, leftmost and not overlapping, whose `group` has at least `least` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0

    @property
    def version(self) -> str:
        definition = f"{self.pattern}\n{self.group}\n{self.least}"
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"


#: A key goes to its END line.  One that is cut off goes as far as its headers and key characters do; a
#: BEGIN line in a sentence has none, and the sentence stays.
PRIVATE_KEY = r"""(?x)
    -----BEGIN\x20(?:[A-Z0-9]+\x20){0,4}PRIVATE\x20KEY(?:\x20BLOCK)?-----
    (?:
        [^-]*+ (?:-(?!----)[^-]*+)*+ -----END\x20(?:[A-Z0-9]+\x20){0,4}PRIVATE\x20KEY(?:\x20BLOCK)?-----
    |
        (?:(?:\s|\\[nr])*+ [A-Za-z-]++:\x20[^\r\n\\]*+)*+
        (?:
            (?:(?:\s|\\[nr])*+ [A-Za-z0-9+/=]{16,}+)++ (?:(?:\s|\\[nr])*+ [A-Za-z0-9+/=]++)?
        |
            (?:\s|\\[nr])*+ [A-Za-z0-9+/=]++ (?=\s*+\Z)
        )?
    )"""

SECRET_RULES = (
    SecretRule("assign", r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule("private_key", PRIVATE_KEY),
    SecretRule("host_token", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,})"),
    SecretRule("signed_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)


def _scanner(rules: Sequence[SecretRule]):
    """A column function: (text, versions of the rules to run) to the spans found."""
    versions = {rule.version: rule for rule in rules}

    def scan(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        compiled = {version: re.compile(rule.pattern) for version, rule in versions.items()}
        found = []
        for text, names in zip(texts, wanted):
            text, spans = text.as_py() or "", []
            for name in names.as_py():
                rule = versions[name]
                for match in compiled[name].finditer(text):
                    if len(match[rule.group]) >= rule.least:
                        spans.append({"rule": name, "start": match.start(), "end": match.end()})
            found.append(spans)
        return pa.array(found, type=pa.list_(pa.struct([("rule", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    scan.__annotations__ = {"texts": pa.Array, "wanted": pa.Array, "return": pa.Array}
    return F.arrow_udf(scan, SPANS).asNondeterministic()


def read_ledger(versions: DataFrame, ledger: str) -> DataFrame:
    """The ledger's rows; none while the folder does not exist."""
    spark = versions.sparkSession
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER_SCHEMA)


def content_address(text: str) -> Column:
    return F.unhex(F.sha2(F.coalesce(F.col(f"`{text}`"), F.lit("")), 256))


def update_ledger(versions: DataFrame, ledger: str, text: str = "text", rules: Sequence[SecretRule] = SECRET_RULES) -> None:
    """Scans the contents of `versions` by the rules that have not seen them and appends one row for each.

    Contents are compared by their address, so only texts with something left to scan are moved.
    """
    known = read_ledger(versions, ledger).groupBy("content").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("done"))
    texts = versions.select(content_address(text).alias("content"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    every_rule = F.array(*[F.lit(rule.version) for rule in rules])
    if known.take(1):
        unseen = F.array_except(every_rule, F.coalesce("done", F.array().cast("array<string>")))
        wanted = texts.select("content").distinct().join(known, "content", "left").select("content", unseen.alias("rules"))
        texts = texts.join(broadcast_if_small(wanted.where(F.size("rules") > 0)), "content")
    else:
        texts = texts.withColumn("rules", every_rule)
    # Combined in the reading tasks, so copies do not travel.
    todo = texts.groupBy("content").agg(F.first("text").alias("text"), F.first("rules").alias("rules"))
    todo.select("content", "rules", _scanner(rules)("text", "rules").alias("spans")).write.mode("append").parquet(ledger)


def scan_versions(versions: DataFrame, ledger: str, text: str = "text", rules: Sequence[SecretRule] = SECRET_RULES) -> DataFrame:
    """`versions` with `secrets`: array of (kind, start, end), by start, then in the order of the rules.

    `ledger` is a folder that all executors reach; pass the same one again to scan only what is new.
    """
    update_ledger(versions, ledger, text, rules)
    place = F.create_map(*[x for i, rule in enumerate(rules) for x in (F.lit(rule.version), F.lit(i))])
    current = F.filter("spans", lambda s: F.element_at(place, s["rule"]).isNotNull())
    ordered = F.array_sort(
        F.transform(F.array_distinct(F.flatten(F.collect_list("current"))), lambda s: F.struct(s["start"].alias("start"), F.element_at(place, s["rule"]).alias("place"), s["end"].alias("end"), F.substring_index(s["rule"], "@", 1).alias("kind")))
    )
    findings = (
        read_ledger(versions, ledger)
        .withColumn("current", current)
        .where(F.size("current") > 0)
        .groupBy(F.col("content").alias("_content"))
        .agg(F.transform(ordered, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("_secrets"))
    )
    address = unused_name(versions, "address")
    rows = versions.drop("secrets").withColumn(address, content_address(text))
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    joined = rows.join(broadcast_if_small(findings), F.col(address) == F.col("_content"), "left")
    return joined.withColumn("secrets", F.coalesce("_secrets", none)).drop(address, "_content", "_secrets")


def redacted(text: Column, secrets: Column, mark: str = "[SECRET]") -> Column:
    """`text` with every span of `secrets` replaced by `mark`; overlapping spans give one mark."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(state: Column, span: Column) -> Column:
        before = F.concat(state["done"], text.substr(state["at"] + 1, span["start"] - state["at"]), F.lit(mark))
        return F.struct(
            F.when(span["start"] >= state["at"], before).otherwise(state["done"]).alias("done"), F.greatest(state["at"], span["end"]).alias("at")
        )

    rest = lambda state: F.concat(state["done"], text.substr(state["at"] + 1, F.length(text)))
    return F.when(F.size(secrets) > 0, F.aggregate(secrets, start, step, rest)).otherwise(text)
