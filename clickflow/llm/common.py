"""Helpers the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.session import ensure_checkpoint_dir, scratch_dir

#: ASCII white space, and a word as a run of anything else.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def saved(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and kept in the shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


#: Whether Spark drops the shuffle files of a query when it ends.
RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and kept as compressed files in the shared folder.

    For large steps: what was shuffled to make them leaves the disks at once.
    """
    spark = df.sparkSession
    path, before = scratch_dir(spark, "rows"), spark.conf.get(RELEASE_SHUFFLES, "false")
    spark.conf.set(RELEASE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(RELEASE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def as_records(docs: DataFrame) -> DataFrame:
    """Each row as one value, ``record``, so that no column of ``docs`` clashes with those joined to it."""
    return docs.select(F.struct("*").alias("record"))


def uniform(*parts: Column) -> Column:
    """A repeatable number in [0, 1) drawn from the hash of the parts."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 52)) / F.lit(float(1 << 52))
