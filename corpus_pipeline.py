"""From crawled documents to packed training sequences, stage by stage.

Every stage takes the documents that the one before it left, and its result is
written to the shared scratch folder before the next one reads it, so a lost
executor costs the current stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.common import WORD, saved
from clickflow.llm.line_dedup import drop_repeated_lines
from clickflow.llm.mixing import mix_sources, repeated_documents
from clickflow.llm.ngram_join import one_of_each
from clickflow.llm.packing import packed, read_ranks, token_pieces
from clickflow.llm.quality import judged, keep_good
from clickflow.session import scratch_dir
from clickflow.sources.tables import read_table


def drop_bad(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the quality rules keep."""
    return keep_good(docs, judged(docs, read_table(spark, data_dir, "labels")))


def drop_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without lines of earlier ones; a document that had nothing else goes."""
    others = F.struct(*[f"`{c}`" for c in docs.columns if c not in ("doc_id", "text")])
    cut = drop_repeated_lines(docs.select("doc_id", "text", others.alias("others")))
    new = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.length("text").cast("long").alias("n_chars")}
    return cut.where((F.col("n_dropped") == 0) | F.col("text").rlike(WORD)).select(
        *[new[c] if c in new else F.col("others")[c].alias(c) for c in docs.columns]
    )


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_of_each(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as often as the mix of sources takes them."""
    return repeated_documents(docs, mix_sources(docs))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of each piece of each document in the training sequences."""
    return packed(saved(token_pieces(docs, read_ranks())))


STAGES = [
    ("quality rules", drop_bad),
    ("line dedup", drop_lines),
    ("near duplicates", drop_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    folder = scratch_dir(spark, "corpus-pipeline")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
