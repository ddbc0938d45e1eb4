"""Near-duplicate documents by exact Jaccard similarity of their word shingles.

Shingles are ranked from rare to frequent over the whole corpus, and this
order is cut into fragments.  The overlap of two documents is counted in each
fragment on its own and summed per pair, so no task sees whole documents.

Which pairs are counted keeps every link but not every pair:

* a document with too few repeated shingles has no partner and leaves at once;
* documents with equal sets count as one;
* linked documents share one of their rarest shingles.  The documents of such
  a shingle are first compared with its pivot only: the one that has the
  fewest rarer shingles, as the original of many edited copies does;
* a pair that this leaves in different components is compared unless a link
  is impossible: because shingles that only one document has leave too few to
  share, or because of the distances from the pivot, as the Jaccard distance
  obeys the triangle inequality.

Defined results: a text of fewer than ``SHINGLE`` words has its whole word
sequence as its one shingle; a null text or one without words has none and
links with nothing; A-Z count as lower case; equal rows, or rows with equal
ids, are documents of their own; a null id is never the smallest unless all
of its component are null.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from clickflow.llm.common import as_records, stored
from clickflow.llm.word_windows import Distinct, answered, bits_of, in_buckets, mixed, words_of
from clickflow.operators.graph import connected_components

SHINGLE = 5
#: Two documents link when PERCENT * union <= 100 * intersection.
PERCENT = 80
FRAGMENTS = 8


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, set_hash, shingles`` for ``doc_id, text``.

    ``shingles`` holds the shingles that other documents have too, or null
    where they are too few for a link.
    """
    texts, buckets = in_buckets(docs.selectExpr("doc_id as id", "text"))

    def sets(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """The distinct shingles of each document with its number, by document."""
        words = words_of(table["text"].combine_chunks(), lower=True)
        hashes, at = words.windows(SHINGLE)
        owner = np.searchsorted(words.first, at, side="right") - 1
        counts = np.diff(words.first)
        short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
        whole = [hash_all(words.hashes[words.first[d] : words.first[d + 1]]) for d in short]
        hashes, owner = np.concatenate([hashes, np.array(whole, np.uint64)]), np.concatenate([owner, short])
        order = np.lexsort((hashes, owner))
        hashes, owner = hashes[order], owner[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        return hashes[new], owner[new]

    def hash_all(words: np.ndarray) -> np.uint64:
        value = np.array([len(words)], np.uint64)
        for word in words:
            value = mixed(value) + word
        return mixed(value)[0]

    # The rows of a bucket may come in another order for the answers, so the order of its hashes can't depend on theirs.
    def distinct(table: pa.Table) -> tuple[Distinct, np.ndarray]:
        hashes, owner = sets(table)
        return Distinct.of(hashes, np.zeros_like(owner), buckets), np.arange(len(table))

    def candidates(table: pa.Table, answers: pa.Table) -> pa.Table:
        hashes, owner = sets(table)
        found = Distinct.of(hashes, np.zeros_like(owner), buckets)
        elsewhere = bits_of(answers, found, buckets)
        unique, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        shared = (elsewhere[np.argsort(found.hashes)] | (counts > 1))[inverse]
        edge = np.searchsorted(owner, np.arange(len(table) + 1))
        n = np.diff(edge)
        repeated = np.diff(np.concatenate([[0], np.cumsum(shared)])[edge])
        together = np.diff(np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(hashes))])[edge])
        enough = (n > 0) & (100 * repeated >= PERCENT * n)
        lists = [hashes[a:b][shared[a:b]].view(np.int64) if e else None for a, b, e in zip(edge, edge[1:], enough, strict=False)]
        columns = [table["id"], pa.array(n), pa.array(mixed(together + n.astype(np.uint64)).view(np.int64)), pa.array(lists, pa.list_(pa.int64()))]
        return pa.table(columns, names=["doc_id", "n_shingles", "set_hash", "shingles"])

    answers = answered(texts, buckets, distinct, by_order=False)
    schema = StructType([docs.schema["doc_id"]]).add("n_shingles", LongType()).add("set_hash", LongType()).add("shingles", ArrayType(LongType()))
    return texts.groupBy("bucket").cogroup(answers.groupBy("bucket")).applyInArrow(candidates, schema)


def needed(size: Column) -> Column:
    """Shingles that a set of this size shares with any partner, at least."""
    return F.ceil(size * PERCENT / 100)


def ranked_shingles(sets: DataFrame) -> DataFrame:
    """``node, size, shingle, frequency, place`` from rare to frequent, for sets that can have a partner.

    ``place`` counts from 1 and includes the shingles that no other set has.
    """
    rows = sets.select(F.col("set_hash").alias("node"), F.col("n_shingles").alias("size"), F.explode("shingles").alias("shingle"))
    frequency = rows.groupBy("shingle").agg(F.count("*").alias("frequency")).where("frequency > 1")
    within = Window.partitionBy("node")
    return (
        rows.join(frequency, "shingle")
        .withColumn("shared", F.count("*").over(within))
        .where(F.col("shared") >= needed(F.col("size")))
        .withColumn("place", F.row_number().over(within.orderBy("frequency", "shingle")) + F.col("size") - F.col("shared"))
    )


def overlaps(pairs: DataFrame, fragments: DataFrame) -> DataFrame:
    """``a, b, common, similarity`` of pairs of nodes: shared shingles per fragment, summed per pair."""
    left = fragments.select(F.col("node").alias("a"), F.col("size").alias("size_a"), "fragment", F.col("part").alias("part_a"))
    right = fragments.select(F.col("node").alias("b"), F.col("size").alias("size_b"), "fragment", F.col("part").alias("part_b"))
    partial = pairs.join(left, "a").join(right, ["b", "fragment"])
    shared = F.sum(F.size(F.array_intersect("part_a", "part_b")))
    return partial.groupBy("a", "b", "size_a", "size_b").agg(shared.alias("common")).select(
        "a", "b", "common", (F.col("common") / (F.col("size_a") + F.col("size_b") - F.col("common"))).alias("similarity")
    )


def linked_sets(sets: DataFrame) -> DataFrame:
    """``node, component`` for the sets that link with another."""
    limit = PERCENT / 100
    ranked = stored(ranked_shingles(sets))
    order = F.col("frequency") + F.pmod("shingle", F.lit(1 << 20)) / (1 << 20)
    cuts = ranked.agg(F.percentile_approx(order, [k / FRAGMENTS for k in range(1, FRAGMENTS)])).first()[0] or []
    fragment = sum(((order > cut).cast("int") for cut in cuts), F.lit(0))
    fragments = stored(
        ranked.groupBy("node", "size", fragment.alias("fragment")).agg(F.collect_list("shingle").alias("part"))
    )
    rare = ranked.where(F.col("place") <= F.col("size") - needed(F.col("size")) + 1)
    pivots = rare.groupBy("shingle").agg(F.min(F.struct(F.col("place") / F.col("size"), "node")).node.alias("pivot"), F.count("*").alias("rows"))
    # a pair that shares rare shingles has a pivot in common
    groups = stored(rare.join(pivots.where("rows > 1"), "shingle").select("pivot", "node", "size", "shared").distinct())

    def possible() -> Column:
        """Whether two documents could link if they shared all they can.

        That is, of the pivot's shingles and of the others that more than one
        document has, as many as the one with fewer of them has.
        """
        most = F.least("common", "common_a") + F.least(F.col("shared") - F.col("common"), F.col("shared_a") - F.col("common_a"))
        return most >= limit * (F.col("size") + F.col("size_a") - most) - 1e-6

    to_pivot = groups.where("node != pivot").select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct()
    starred = stored(overlaps(to_pivot, fragments))
    links = starred.where(F.col("similarity") >= limit).select(F.col("a").alias("src"), F.col("b").alias("dst"))
    first = connected_components(links, groups.select("node").distinct())
    measured = (
        groups.join(starred.select(F.col("a").alias("node"), F.col("b").alias("pivot"), "common", "similarity"), ["node", "pivot"], "left")
        .join(first, "node")
        .join(first.select(F.col("node").alias("pivot"), F.col("component").alias("pivot_component")), "pivot")
        .select("pivot", "node", "size", "shared", "common", "component", "pivot_component", "similarity")
        .where("similarity is not null")
    )
    measured = stored(measured)
    apart = measured.where("component != pivot_component").select(
        "pivot", *[F.col(c).alias(f"{c}_a") for c in ("node", "size", "shared", "common", "component", "similarity")]
    )
    rest = (
        apart.join(measured, "pivot")
        .where((F.col("component") != F.col("component_a")) & possible())
        .where(F.abs(F.col("similarity") - F.col("similarity_a")) <= 1 - limit + 1e-9)
        .select(F.least("node", "node_a").alias("a"), F.greatest("node", "node_a").alias("b"))
        .distinct()
    )
    more = overlaps(rest, fragments).where(F.col("similarity") >= limit).select(F.col("a").alias("src"), F.col("b").alias("dst"))
    return connected_components(links.unionByName(more))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, set_hash, component_id`` for ``doc_id, text``.

    ``component_id`` is the smallest id that links lead to.  Ids may be of any
    type that has an order.
    """
    found = stored(shingle_sets(docs))
    sets = found.where("shingles is not null").dropDuplicates(["set_hash"])
    named = found.join(linked_sets(sets).withColumnRenamed("node", "set_hash"), "set_hash", "left").withColumn(
        "component", F.coalesce("component", "set_hash")
    )
    smallest = named.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(smallest, "component", "left").select(
        "doc_id",
        "n_shingles",
        "set_hash",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with the document of the smallest id of each component, once per id and text.

    Where several texts of a component have this id, or no id, one of them stays.
    """
    # an id together with its text tells documents without an id apart, and puts them last
    named = F.struct(F.isnull("doc_id").alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
    groups = near_duplicates(docs.select(named.alias("doc_id"), "text"))
    firsts = groups.where("doc_id = component_id").select(F.col("doc_id.id").alias("first_id"), F.col("doc_id.text").alias("first_text")).distinct()
    same = F.col("record.doc_id").eqNullSafe(F.col("first_id")) & (F.xxhash64("record.text") == F.col("first_text"))
    kept = as_records(docs).join(firsts, same, "left_semi")
    once = kept.groupBy("record.doc_id", F.xxhash64("record.text")).agg(F.first("record").alias("record"))
    return once.select("record.*")
