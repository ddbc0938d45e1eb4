"""Mix sources to target weights by pivotal dependent rounding.

Every document of a source should enter the mix ``target / source size``
times.  The whole part is taken as it is.  The fractional parts are rounded
together: two documents at a time, mass moves at random from one to the other
until one of them is integral, which keeps both the expected copies of each
document and the number of words taken from the source.  Groups of a few
hundred documents are rounded side by side and leave one fractional document
each; those residuals are grouped again, level by level, until every source
has one left.

Defined results: a null or empty text has size 0 and takes nothing; a null
source is a source of its own, sorted last; rows equal in id, source and text
get equal copies; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.common import WORD, as_records, bound, saved, uniform

#: Mean number of documents that one group rounds; a group becomes one row.
GROUP_ROWS = 256


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``source, source_size, target`` for a table with one row per source.

    Sources in code point order, null last, take the weights in turn.  The
    mix has ``share`` times all words, and no source gives more than ``most``
    times its own; what a capped source cannot give is shared by the others.
    With the sources ordered by cap per weight, the common level of the
    uncapped ones is the largest level that any cut of this order gives.
    The windows here see one row per source, not per document.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    level = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    total = Window.partitionBy()
    capped_before = F.sum("cap").over(level) - F.col("cap")
    weight_left = F.sum("weight").over(total) - F.sum("weight").over(level) + F.col("weight")
    return (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int")))
        .withColumn("cap", most * F.col("source_size"))
        .withColumn("level", (share * F.sum("source_size").over(total) - capped_before) / weight_left)
        .withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(total)))
        .select("source", "source_size", "target", "documents")
    )


def _round_pair(carried: Column, new: Column, seed: int) -> Column:
    """Move mass between two fractional documents until one is integral.

    Returns ``rounded`` (the integral one, ``p`` 0 or 1) and ``carried`` (the
    other, with what mass it has now).  Mass is counted in words, so a
    document of twice the size changes by half the probability.
    """
    ratio = carried.size / new.size

    def move(m: Column) -> Column:
        rises = uniform(new.id, new.text_hash, F.lit(seed)) * (m.up + m.down) < m.down
        first_done = F.when(rises, m.up >= 1 - carried.p).otherwise(m.down >= carried.p)
        first = F.when(rises, carried.p + m.up).otherwise(carried.p - m.down)
        second = F.when(rises, new.p - m.up * ratio).otherwise(new.p + m.down * ratio)
        whole = F.when(first_done, rises.cast("double")).otherwise((~rises).cast("double"))
        return F.struct(
            F.when(first_done, carried.withField("p", whole)).otherwise(new.withField("p", whole)).alias("rounded"),
            F.when(first_done, new.withField("p", second)).otherwise(carried.withField("p", first)).alias("carried"),
        )

    moves = F.struct(
        F.least(1 - carried.p, new.p / ratio).alias("up"), F.least(carried.p, (1 - new.p) / ratio).alias("down")
    )
    return bound(moves, move)


def _round_group(items: Column, seed: int) -> Column:
    """Fold a group: ``rounded`` holds its integral documents, ``carried`` the one left."""
    start = F.struct(F.slice(items, 1, 0).alias("rounded"), items[0].alias("carried"))

    def step(state: Column, new: Column) -> Column:
        return bound(
            _round_pair(state.carried, new, seed),
            lambda r: F.struct(F.array_append(state.rounded, r.rounded).alias("rounded"), r.carried.alias("carried")),
        )

    return F.aggregate(F.slice(items, F.lit(2), F.size(items)), start, step)


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """Copies of each document of ``doc_id, source, text``.

    Returns one row per distinct ``doc_id, source, text_hash`` with ``size``
    (words), ``repeats`` (equal rows), ``source_size``, ``target`` and
    ``copies``.
    """
    items = saved(
        docs.select(
            F.col("doc_id").alias("id"),
            "source",
            F.xxhash64("text").alias("text_hash"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("words"),
        )
        .groupBy("id", "source", "text_hash", "words")
        .agg(F.count("*").alias("repeats"))
    )
    sizes = items.groupBy("source").agg(
        F.sum(F.col("words") * F.col("repeats")).alias("source_size"), F.count("*").alias("documents")
    )
    targets = saved(source_targets(sizes, weights, share, most))
    largest = targets.agg(F.max("documents")).first()[0] or 0

    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    planned = _with_targets(items, targets).withColumn("rate", rate).withColumn("base", F.floor("rate"))
    whole = (F.col("words") == 0) | (F.col("rate") == F.col("base"))
    open_items = planned.where(~whole).select(
        "source",
        "documents",
        F.struct(
            "id",
            "text_hash",
            (F.col("words") * F.col("repeats")).cast("double").alias("size"),
            (F.col("rate") - F.col("base")).alias("p"),
        ).alias("item"),
    )

    rounded, levels = [], max(1, math.ceil(math.log(max(largest, 2), GROUP_ROWS)))
    for depth in range(levels + 1):
        groups = F.ceil(F.col("documents") / F.lit(float(GROUP_ROWS) ** (depth + 1))) if depth < levels else F.lit(1)
        draw = F.xxhash64("item.id", "item.text_hash", F.lit(seed + depth))
        folded = saved(
            open_items.groupBy("source", "documents", F.pmod(draw, groups).alias("group"))
            .agg(F.sort_array(F.collect_list(F.struct(draw.alias("draw"), "item"))).alias("drawn"))
            .select("source", "documents", _round_group(F.col("drawn.item"), seed + depth).alias("state"))
        )
        rounded.append(folded.select("source", F.explode("state.rounded").alias("item")))
        open_items = folded.select("source", "documents", F.col("state.carried").alias("item"))
    last = F.col("item").withField("p", (uniform(F.col("item.id"), F.lit(seed)) < F.col("item.p")).cast("double"))
    decided = open_items.select("source", last.alias("item"))
    for part in rounded:
        decided = decided.unionByName(part)
    decided = decided.select(
        F.col("source").alias("s"), F.col("item.id").alias("i"), F.col("item.text_hash").alias("h"), F.col("item.p").alias("extra")
    )
    same = F.col("id").eqNullSafe(F.col("i")) & (F.col("text_hash") == F.col("h")) & F.col("source").eqNullSafe(F.col("s"))
    return planned.join(decided, same, "left").select(
        F.col("id").alias("doc_id"),
        "source",
        "text_hash",
        F.col("words").alias("size"),
        "repeats",
        "source_size",
        "target",
        (F.col("base") + F.coalesce("extra", F.lit(0.0))).cast("long").alias("copies"),
    )


def _with_targets(items: DataFrame, targets: DataFrame) -> DataFrame:
    named = targets.withColumnRenamed("source", "of_source")
    return items.join(named, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")


def repeated_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it."""
    chosen = mix.where("copies > 0").select(
        F.col("doc_id").alias("mix_id"), F.col("source").alias("mix_source"), F.col("text_hash").alias("mix_hash"), "copies"
    )
    same = (
        F.col("record.doc_id").eqNullSafe(F.col("mix_id"))
        & F.col("record.source").eqNullSafe(F.col("mix_source"))
        & (F.xxhash64("record.text") == F.col("mix_hash"))
    )
    copies = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    return as_records(docs).join(chosen, same).select("record", copies).select("record.*")
