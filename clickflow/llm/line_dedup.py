"""Drop lines that earlier documents hold, against levelled sorted runs of line hashes.

The hashes of all lines seen so far lie in runs: Parquet folders sorted by
hash.  A batch of documents is compared with the runs by merge joins, then
its own new hashes become a run of level 0.  When a level has ``FANOUT``
runs they are merged into one run of the next level, so a hash is rewritten
once per level and a batch reads few runs.

Defined results: a null or empty text is one empty line; lines are compared
without ASCII white space at their ends and without regard to the case of
A-Z; shorter ones than ``min_chars`` always stay; the document with the
smallest id keeps all its copies of a line; a null id counts as larger than
any other; equal rows are treated alike.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.common import saved, text_or_empty
from clickflow.session import scratch_dir

FANOUT = 4
LAST_ID = (1 << 63) - 1


@dataclass
class LineRuns:
    """Runs of line hashes below ``root``; ``levels`` lists the folders of each level."""

    spark: SparkSession
    root: str
    levels: list[list[str]] = field(default_factory=list)
    written: int = 0

    def _write(self, hashes: DataFrame, level: int) -> None:
        path = f"{self.root}/run-{self.written:06d}-level-{level}"
        self.written += 1
        hashes.select("line_hash").repartition("line_hash").sortWithinPartitions("line_hash").write.parquet(path)
        self.levels += [[] for _ in range(level + 1 - len(self.levels))]
        self.levels[level].append(path)

    def seen(self) -> DataFrame | None:
        """All hashes of the runs; no hash is in two of them."""
        paths = [p for level in self.levels for p in level]
        return self.spark.read.schema("line_hash binary").parquet(*paths) if paths else None

    def add(self, hashes: DataFrame) -> None:
        """Add hashes that no run holds yet, then merge the levels that are full."""
        self._write(hashes, 0)
        for level in range(len(self.levels) + 1):
            if level < len(self.levels) and len(self.levels[level]) >= FANOUT:
                full, self.levels[level] = self.levels[level], []
                self._write(self.spark.read.schema("line_hash binary").parquet(*full), level + 1)


def line_key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(" \t\n\x0b\x0c\r")), ascii_uppercase, ascii_lowercase)


def corpus_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Every line: ``id, text_hash, line, line_hash``; the hash is null for short lines."""
    lines = docs.select(
        F.coalesce("doc_id", F.lit(LAST_ID)).alias("id"),
        F.xxhash64("text").alias("text_hash"),
        F.posexplode(F.split(text_or_empty("text"), "\n", -1)).alias("line", "content"),
    ).withColumn("key", line_key(F.col("content")))
    return lines.select(
        "id", "text_hash", "line", F.when(F.length("key") >= min_chars, F.unhex(F.md5("key"))).alias("line_hash")
    )


def repeated_lines(lines: DataFrame, runs: LineRuns) -> DataFrame:
    """The lines of a batch that a run or an earlier document of the batch holds; adds the batch to the runs."""
    first = lines.where("line_hash is not null").groupBy("line_hash").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    seen = runs.seen()
    if seen is None:
        first = saved(first.withColumn("old", F.lit(False)))
    else:
        first = saved(first.join(seen.withColumn("old", F.lit(True)), "line_hash", "left").fillna(False, ["old"]))
    runs.add(first.where("not old"))
    shared = first.where("old or last_id > first_id").select("line_hash", "first_id", "old")
    return lines.join(shared, "line_hash").where("old or id > first_id").select("id", "text_hash", "line")


def drop_repeated_lines(docs: DataFrame, runs: LineRuns | None = None, batches: int = 4, min_chars: int = 10) -> DataFrame:
    """``docs`` with the repeated lines cut from ``text``, and ``n_lines``, ``n_dropped``.

    The documents are handled in batches by ascending id.  Pass the ``runs``
    of an earlier call to compare with what that call has seen.
    """
    spark = docs.sparkSession
    runs = runs or LineRuns(spark, scratch_dir(spark, "line-runs"))
    lines = saved(corpus_lines(docs, min_chars))
    cuts = docs.agg(F.percentile_approx("doc_id", [k / batches for k in range(1, batches)])).first()[0] or []
    edges = [None, *sorted(set(cuts)), None]
    dropped = []
    for low, high in zip(edges, edges[1:], strict=False):
        inside = F.lit(True) if low is None else F.col("id") > low
        dropped.append(repeated_lines(lines.where(inside if high is None else inside & (F.col("id") <= high)), runs))
    gone = reduce(DataFrame.unionByName, dropped).distinct()
    flags = (
        lines.select("id", "text_hash", "line", F.lit(False).alias("gone"))
        .unionByName(gone.withColumn("gone", F.lit(True)))
        .groupBy("id", "text_hash", "line")
        .agg(F.max("gone").alias("gone"))
        .groupBy("id", "text_hash")
        .agg(F.sort_array(F.collect_list(F.struct("line", "gone"))).gone.alias("line_gone"))
        .where(F.array_contains("line_gone", True))
        .select(F.col("id").alias("of_id"), F.col("text_hash").alias("of_text"), "line_gone")
    )
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    same = (F.coalesce("doc_id", F.lit(LAST_ID)) == F.col("of_id")) & (F.xxhash64("text") == F.col("of_text"))
    content = F.split(text_or_empty("text"), "\n", -1)
    kept = F.array_join(F.filter(content, lambda _, i: ~F.get("line_gone", i)), "\n")
    return docs.join(flags, same, "left").select(
        *[F.when(F.col("line_gone").isNull(), F.col("text")).otherwise(kept).alias("text") if c == "text" else F.col(f"`{c}`") for c in names],
        F.size(content).cast("long").alias("n_lines"),
        F.coalesce(F.size(F.filter("line_gone", lambda g: g)), F.lit(0)).cast("long").alias("n_dropped"),
    )
