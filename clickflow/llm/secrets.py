"""Find secrets in all versions of a set of files, scanning each content once.

A text is a blob, named by its SHA-256.  The ledger holds what each pair of
blob and rule version gave.  A scan takes only the pairs that the ledger
lacks, adds them, and joins the findings back to every path with that content.

Defined results: a null text is empty; a blob without findings is in the
ledger with an empty list, so it is not scanned again; spans count code
points and their end is exclusive; equal rows give equal results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.common import bound, text_or_empty
from clickflow.session import scratch_dir


@dataclass(frozen=True)
class Rule:
    """Leftmost matches of ``pattern``; those whose ``group`` is shorter than ``min_chars`` are dropped."""

    kind: str
    pattern: str
    group: int
    min_chars: int


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)

LEDGER_SCHEMA = "blob binary, rules int, spans array<struct<start:int,kind:int,end:int>>"


def rule_spans(text: Column, number: int, rule: Rule) -> Column:
    """Spans of one rule.  Their places follow from the lengths of the matches and of the text between them."""

    def spans(parts: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            start = state.at + F.length(F.get(parts.gaps, i))
            end = start + F.length(F.get(parts.matches, i))
            long_enough = F.length(F.get(parts.checked, i)) >= rule.min_chars
            span = F.struct(start.alias("start"), F.lit(number).alias("kind"), end.alias("end"))
            found = F.when(long_enough, F.array_append(state.found, span)).otherwise(state.found)
            return F.struct(end.alias("at"), found.alias("found"))

        none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
        start = F.struct(F.lit(0).alias("at"), none.alias("found"))
        places = F.filter(F.sequence(F.lit(0), F.size(parts.matches)), lambda i: i < F.size(parts.matches))
        return F.aggregate(places, start, step, lambda state: state.found)

    pattern = F.lit(rule.pattern)
    parts = F.struct(
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("matches"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("checked"),
        F.split(text, rule.pattern, -1).alias("gaps"),
    )
    return F.when(text.rlike(rule.pattern), bound(parts, spans)).otherwise(F.array().cast("array<struct<start:int,kind:int,end:int>>"))


def scan(blobs: DataFrame, rules: tuple[Rule, ...], version: int) -> DataFrame:
    """Ledger rows for ``blob, text``; spans by start, then in the order of the rules."""
    found = F.concat(*[rule_spans(F.col("text"), k, rule) for k, rule in enumerate(rules)])
    return blobs.select("blob", F.lit(version).alias("rules"), F.sort_array(found).alias("spans"))


class BlobLedger:
    """Scanned pairs of blob and rule version, in a Parquet folder that only grows."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = path or scratch_dir(spark, "blob-ledger")
        self.spark.createDataFrame([], LEDGER_SCHEMA).write.mode("append").parquet(self.path)

    def rows(self, version: int) -> DataFrame:
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.path).where(F.col("rules") == version)

    def update(self, files: DataFrame, rules: tuple[Rule, ...] = RULES, version: int = 1) -> None:
        """Scan the contents of ``blob, text`` that this rule version hasn't seen."""
        new = files.join(self.rows(version).select("blob"), "blob", "left_anti")
        once = new.groupBy("blob").agg(F.first("text").alias("text"))
        scan(once, rules, version).write.mode("append").parquet(self.path)


def find_secrets(
    docs: DataFrame, ledger: BlobLedger | None = None, rules: tuple[Rule, ...] = RULES, version: int = 1
) -> DataFrame:
    """``doc_id, blob, spans`` for every row of ``docs``; ``kind`` is the number of the rule."""
    ledger = ledger or BlobLedger(docs.sparkSession)
    blob = F.unhex(F.sha2(text_or_empty("text"), 256))
    ledger.update(docs.select(blob.alias("blob"), text_or_empty("text").alias("text")), rules, version)
    paths = docs.select("doc_id", blob.alias("blob"))
    return paths.join(ledger.rows(version).select("blob", "spans"), "blob", "left").select("doc_id", "blob", "spans")
