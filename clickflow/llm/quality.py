"""Quality rules whose cutoffs limit how many good documents they reject.

One half of the labelled documents orders the cutoffs of a stratum (a
language), those that cost the fewest good documents first; cutoffs that catch
no further bad documents net of the good ones they cost are left out.  Taken in
this order, each cutoff adds to what the ones before it reject.  On the other
half, an exact binomial test decides how far the order may be followed: whether
the true share of good documents that all rules together reject is below the
allowed risk.  As rejections only grow along the order, the tests of a stratum
need no correction for their number; the error level is divided by the number
of strata, so all cutoffs chosen hold together, and about 200 good labels are
enough for a stratum.  Of the proven places in the order, the one that gains
most is used; without one, the rules reject nothing in that stratum.

Defined results: a null or empty text has no words and fails the base rule;
a null stratum is a stratum of its own; labels that are null, or of unknown
documents, are not used; an empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.common import SPACE, WORD, as_records, bound, saved, text_or_empty, uniform

#: What each rule measures, from the columns of ``measures``; larger is worse.
RULES = {
    "symbols_per_word": "try_divide(n_symbols, n_words)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "repeated_lines": "try_divide(n_dup_lines, n_lines)",
    "capitals": "try_divide(n_capitals, word_chars)",
    "long_words": "try_divide(word_chars, 40 * n_words)",
}
#: Candidate cutoffs of a rule are k / STEPS for k from 1 to STEPS.
STEPS = 50
#: Bad documents that a cutoff has to catch for each good one it costs.
PRICE = 10
WINDOW = 3


def repeated_words(words: Column) -> Column:
    """Words inside a window of three words that the text has twice or more."""

    def covered(windows: Column) -> Column:
        def same(j: Column, window: Column) -> Column:
            return F.coalesce(F.get(windows, j).h == window.h, F.lit(False))

        twice = F.filter(windows, lambda x, j: same(j - 1, x) | same(j + 1, x))
        return bound(
            F.sort_array(F.transform(twice, lambda x: x.i)),
            lambda starts: F.aggregate(
                F.transform(starts, lambda i, j: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, j + 1) - i, F.lit(WINDOW)))),
                F.lit(0),
                lambda total, n: total + n,
            ),
        )

    starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))
    hashed = F.transform(
        starts, lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i"))
    )
    return bound(F.sort_array(hashed), covered)


def measures(docs: DataFrame) -> DataFrame:
    """Counts of the whole text of ``doc_id, text, stratum``."""

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
        )

    def lines(content: Column) -> Column:
        return F.struct(
            F.size(content).cast("long").alias("n_lines"),
            (F.size(content) - F.size(F.array_distinct(content))).cast("long").alias("n_dup_lines"),
        )

    text = text_or_empty("text")
    return docs.select(
        "doc_id",
        "stratum",
        F.xxhash64("text").alias("text_hash"),
        bound(F.filter(F.split(text, SPACE + "+"), lambda w: w != ""), counts).alias("w"),
        bound(F.filter(F.split(text, "\n", -1), lambda x: x.rlike(WORD)), lines).alias("l"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
    ).select("doc_id", "stratum", "text_hash", "w.*", "l.*", "n_symbols", "n_capitals")


def binomial_tail(hits: Column, trials: Column, risk: float) -> Column:
    """Log of the chance of at most ``hits`` of ``trials``, each with probability ``risk``."""
    start = trials * F.log(F.lit(1 - risk))

    def step(state: Column, i: Column) -> Column:
        term = state.term + F.log((trials - i + 1) / i * (risk / (1 - risk)))
        high, low = F.greatest(term, state.total), F.least(term, state.total)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    return F.aggregate(
        F.filter(F.sequence(F.lit(0), hits.cast("int")), lambda i: i > 0),
        F.struct(start.alias("term"), start.alias("total")),
        step,
        lambda state: state.total,
    )


def _scores() -> Column:
    """Each rule's value as the largest k with k / STEPS at or below it."""
    values = [
        F.struct(F.lit(name).alias("rule"), F.least(F.floor(F.coalesce(F.expr(value), F.lit(0.0)) * STEPS), F.lit(STEPS)).cast("int").alias("step"))
        for name, value in RULES.items()
    ]
    return F.array(*values)


def _count(quality: int) -> Column:
    return F.count_if(F.col("quality") == quality)


def ordered_cutoffs(marked: DataFrame) -> DataFrame:
    """``of_stratum, path``: cutoffs worth their cost, from the one that costs the fewest good documents."""
    bins = marked.select("stratum", "quality", F.explode("scores").alias("s")).groupBy("stratum", "s.rule", "s.step")
    stricter = Window.partitionBy("stratum", "rule").orderBy(F.desc("step"))
    return (
        bins.agg(_count(1).alias("good"), _count(0).alias("bad"))
        .select("stratum", "rule", "step", F.sum("good").over(stricter).alias("hits"), F.sum("bad").over(stricter).alias("caught"))
        .withColumn("gain", F.col("caught") - PRICE * F.col("hits"))
        .withColumn("before", F.coalesce(F.max("gain").over(stricter.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .where((F.col("step") > 0) & (F.col("gain") > F.greatest("before", F.lit(0))))
        .groupBy(F.col("stratum").alias("of_stratum"))
        .agg(F.sort_array(F.collect_list(F.struct("hits", "caught", "rule", F.col("step").alias("cutoff")))).alias("path"))
    )


def proven_cutoffs(measured: DataFrame, labels: DataFrame, risk: float, error: float) -> DataFrame:
    """``stratum, rule, cutoff`` (a step) for the rules that pass the tests."""
    known = labels.where("quality is not null").select("doc_id", "quality").distinct()
    tested = uniform(F.lit("tested"), F.col("doc_id")) < 0.5
    marked = saved(measured.join(known, "doc_id").select("stratum", "quality", tested.alias("tested"), _scores().alias("scores")))
    paths = saved(ordered_cutoffs(marked.where("not tested")))
    strata = max(1, paths.count())
    rejects = F.transform("path", lambda p: F.exists("scores", lambda s: (s.rule == p.rule) & (s.step >= p.cutoff)))
    bins = (
        marked.join(paths, F.col("stratum").eqNullSafe(F.col("of_stratum")))
        .groupBy("stratum", "path", F.array_position(rejects, True).alias("place"))
        .agg(*[F.count_if(F.col("tested") & (F.col("quality") == 1)).alias("held_out"), _count(1).alias("good"), _count(0).alias("bad")])
        .groupBy("stratum", "path")
        .agg(F.sum("held_out").alias("trials"), F.collect_list(F.struct("place", "held_out", "good", "bad")).alias("bins"))
        .select("*", F.explode(F.sequence(F.lit(1), F.size("path"))).alias("until"))
    )

    def rejected(which: str) -> Column:
        within = lambda b: (b.place > 0) & (b.place <= F.col("until"))
        return F.aggregate("bins", F.lit(0).cast("long"), lambda n, b: n + F.when(within(b), b[which]).otherwise(0))

    return (
        bins.select("stratum", "path", "until", "trials", rejected("held_out").alias("hits"), (rejected("bad") - PRICE * rejected("good")).alias("gain"))
        .where((F.col("gain") > 0) & (F.col("hits") < risk * F.col("trials")))
        .where(binomial_tail(F.col("hits"), F.col("trials"), risk) <= math.log(error / strata))
        .groupBy("stratum")
        .agg(F.max(F.struct("gain", -F.col("until"), F.slice("path", F.lit(1), F.col("until")).alias("path"))).path.alias("path"))
        .select("stratum", F.explode("path").alias("p"))
        .groupBy("stratum", "p.rule")
        .agg(F.min("p.cutoff").alias("cutoff"))
    )


def judged(docs: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = 0.05, error: float = 0.05) -> DataFrame:
    """Measures and verdict of each row of ``docs``.

    At most ``risk`` of the good documents of a stratum are rejected by the
    learned cutoffs, with probability ``1 - error`` for all strata at once.
    """
    measured = saved(measures(docs.select("doc_id", F.col(stratum).alias("stratum"), "text")))
    cutoffs = (
        proven_cutoffs(measured, labels, risk, error)
        .groupBy(F.col("stratum").alias("of_stratum"))
        .agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    )
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rejected = F.coalesce(F.exists(_scores(), lambda s: s.step >= F.element_at("cutoffs", s.rule)), F.lit(False))
    return (
        measured.join(cutoffs, F.col("stratum").eqNullSafe(F.col("of_stratum")), "left")
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & ~rejected)
        .drop("of_stratum", "cutoffs")
    )


def keep_good(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The rows of ``docs`` that their verdict keeps."""
    kept = verdicts.where("kept").select(F.col("doc_id").alias("kept_id"), F.col("text_hash").alias("kept_text")).distinct()
    same = F.col("record.doc_id").eqNullSafe(F.col("kept_id")) & (F.xxhash64("record.text") == F.col("kept_text"))
    return as_records(docs).join(kept, same, "left_semi").select("record.*")
