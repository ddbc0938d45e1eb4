"""Cut passages that an earlier document already has, over a De Bruijn graph of words.

The edges of the graph are the windows of ``k`` words.  An edge that also
starts in a document of smaller id is a repeated one.  Repeated edges that
follow each other in a document form a path without a branch out of the
repeated part, and are compacted into one span of words, given by its place
in the document.

Defined results: a null or empty text has no words and stays; a text of fewer
than ``k`` words stays; a null id counts as larger than any other; documents
with the same id don't repeat each other; equal rows give equal results.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickflow.llm.word_windows import LAST_ID, Distinct, Words, answered, bits_of, in_buckets, words_of

WINDOW = 13


def repeated_spans(docs: DataFrame, k: int = WINDOW) -> DataFrame:
    """``doc_id, text, n_words, spans`` for ``doc_id, text``.

    ``spans`` lists the repeated passages as the numbers of their first word
    and of the word after their last.
    """
    texts, buckets = in_buckets(docs.selectExpr("doc_id as id", "text"))

    def edges(table: pa.Table) -> tuple[pa.Table, np.ndarray, Words, np.ndarray, np.ndarray, np.ndarray, Distinct]:
        ids = table["id"].fill_null(LAST_ID).to_numpy()
        order = np.argsort(ids, kind="stable")
        table, ids = table.take(pa.array(order)), ids[order]
        words = words_of(table["text"].combine_chunks())
        hashes, at = words.windows(k)
        docs = np.searchsorted(words.first, at, side="right") - 1
        # rows of equal ids may come in another order for the answers, so they count as one document here
        return table, ids, words, hashes, at, docs, Distinct.of(hashes, np.searchsorted(ids, ids[docs]), buckets)

    def distinct(table: pa.Table) -> tuple[Distinct, np.ndarray]:
        _, ids, *_, found = edges(table)
        return found, ids

    def compact(table: pa.Table, answers: pa.Table) -> pa.Table:
        table, ids, words, hashes, at, docs, found = edges(table)
        elsewhere = bits_of(answers, found, buckets)
        order = np.argsort(found.hashes)
        where = order[np.searchsorted(found.hashes[order], hashes)]
        repeated = at[elsewhere[where] | (ids[docs] > ids[found.docs[where]])]
        # a span covers the words of all its edges; it ends where no repeated edge reaches, or with the document
        change = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(change, repeated, 1)
        np.add.at(change, repeated + k, -1)
        inside = np.concatenate([[0], np.cumsum(change)[:-1] > 0, [0]]).astype(np.int8)
        step = np.diff(inside)
        step_in, step_out = step[: len(words.hashes)] == 1, step[1 : len(words.hashes) + 1] == -1
        bounds = words.first[1:-1]
        bounds = bounds[(bounds > 0) & (bounds < len(words.hashes))]
        cut = bounds[(inside[bounds + 1] == 1) & (inside[bounds] == 1)]
        step_in[cut], step_out[cut - 1] = True, True
        start, end = np.flatnonzero(step_in), np.flatnonzero(step_out) + 1
        edge = np.searchsorted(start, words.first)
        base = np.repeat(words.first[:-1], np.diff(edge))
        spans = pa.StructArray.from_arrays([pa.array(start - base), pa.array(end - base)], ["start", "end"])
        listed = pa.ListArray.from_arrays(pa.array(edge, pa.int32()), spans)
        return pa.table([table["id"], table["text"], pa.array(np.diff(words.first)), listed], names=["doc_id", "text", "n_words", "spans"])

    answers = answered(texts, buckets, distinct, by_order=True)
    schema = "doc_id long, text string, n_words long, spans array<struct<start:long,end:long>>"
    return texts.groupBy("bucket").cogroup(answers.groupBy("bucket")).applyInArrow(compact, schema)
