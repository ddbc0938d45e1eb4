"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.common import SPACE, bound, saved
from clickflow.llm.html_text import page_texts
from clickflow.llm.line_dedup import drop_repeated_lines
from clickflow.llm.mixing import mix_sources
from clickflow.llm.ngram_join import near_duplicates
from clickflow.llm.packing import packed, read_ranks, token_pieces
from clickflow.llm.quality import judged
from clickflow.llm.secrets import RULES, find_secrets
from clickflow.llm.sharding import shard_of, shuffled_shards
from clickflow.llm.span_dedup import repeated_spans
from clickflow.llm.token_files import read_token_files, tokenizer_json, write_token_files
from clickflow.llm.vector_search import nearest, whole_vectors
from clickflow.session import scratch_dir
from clickflow.sources.tables import read_table


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words each document gives to a mix of all sources at their target weights."""
    mix = mix_sources(read_table(spark, data_dir, "documents"))
    return mix.withColumn("repeat", F.explode(F.sequence(F.lit(1), F.col("repeats").cast("int")))).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def shuffled_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of every document after a full shuffle into eight shards."""
    text = F.coalesce("text", F.lit(""))
    return shuffled_shards(read_table(spark, data_dir, "documents").withColumn("grown_shard", shard_of("doc_id", 9)), 8).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        "grown_shard",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that a document of smaller id holds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of passwords, access keys and long hex strings in every document."""
    kinds = F.array(*[F.lit(r.kind) for r in RULES])
    named = F.array_join(
        F.transform("spans", lambda s: F.concat_ws(":", F.get(kinds, s.kind), s.start.cast("string"), s.end.cast("string"))), ","
    )
    counts = [F.size(F.filter("spans", lambda s: s.kind == k)).cast("long").alias(f"n_{r.kind}") for k, r in enumerate(RULES)]
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", *counts, F.sha2(named, 256).alias("base_sha256"), named.alias("spans"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every text and whether the quality rules keep it."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    return judged(docs, labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's tokens in sequences of 1,024."""
    return packed(saved(token_pieces(read_table(spark, data_dir, "documents"), read_ranks())))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page as plain text."""
    return page_texts(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every 20th vector among all others."""
    vectors = whole_vectors(read_table(spark, data_dir, "embeddings"))
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the 13-word passages that a document of smaller id has."""
    found = repeated_spans(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    words = F.filter(F.split(F.coalesce("text", F.lit("")), SPACE + "+"), lambda w: w != "")
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)

    def kept(all_words: Column) -> Column:
        """The words between the spans, taken as whole slices."""
        after = F.concat(F.array(F.lit(0).cast("long")), F.col("spans.end"))
        until = F.concat(F.col("spans.start"), F.array(F.col("n_words")))
        gaps = F.transform(F.arrays_zip(after.alias("a"), until.alias("b")), lambda g: F.slice(all_words, g.a + 1, g.b - g.a))
        return F.array_join(F.flatten(gaps), " ")

    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2(bound(words, kept), 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicates(docs).select("doc_id", "n_shingles", "component_id")


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, as read back from the files that hold them."""
    folder = scratch_dir(spark, "token-ids")
    write_token_files(read_table(spark, data_dir, "documents"), tokenizer_json("word_bpe_49k.json"), folder)
    return read_token_files(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
