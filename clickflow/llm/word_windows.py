"""Find the word windows that a corpus repeats, without sorting all windows in one place.

The texts lie in buckets of a known size.  Each bucket hashes its windows and
sends every distinct hash once to the owner of its hash range.  The owner
answers with one bit per hash, in the order in which they came.  So a passage
in a third of all documents costs its owner one hash per bucket, and a text
crosses the network once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_BYTES = 12 << 20
SLICE_BYTES = 2 << 20
LAST_ID = (1 << 63) - 1

#: Odd multipliers (fractional digits of the golden ratio, of pi and of e) and a value per byte.
STEP, MIX, GRAM = np.uint64(0x9E3779B97F4A7C15), np.uint64(0x243F6A8885A308D3), np.uint64(0xB7E151628AED2A6B)
BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SPACES = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * MIX
    values = (values ^ (values >> np.uint64(29))) * STEP
    return values ^ (values >> np.uint64(32))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base)
    out[:1] = 1
    return np.multiply.accumulate(out)


@dataclass
class Words:
    """Words of some documents: their hashes, and where each document's words start."""

    hashes: np.ndarray
    first: np.ndarray

    def windows(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The hash of each window of ``k`` words within a document, and the place of its first word."""
        n = len(self.hashes) - k + 1
        if n <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        value = self.hashes[:n].copy()
        for j in range(1, k):
            value = value * GRAM + self.hashes[j : j + n]
        crosses = np.zeros(n + k, bool)
        for start in self.first[1:-1]:
            crosses[max(0, start - k + 1) : start] = True
        at = np.flatnonzero(~crosses[:n])
        return mixed(value[at]), at


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """Words of the texts, as runs of anything but ASCII white space; ``lower`` ignores the case of A-Z."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
    ends = np.cumsum(sizes, dtype=np.int64)
    values = BYTE_VALUES.copy()
    if lower:
        values[65:91] = values[97:123]
    hashes, counts, at = [np.empty(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + SLICE_BYTES)))
        data = np.frombuffer("".encode().join(x for x in texts[at:stop].cast(pa.binary()).to_pylist() if x), np.uint8)
        edge = np.concatenate([[0], np.cumsum(sizes[at:stop])])
        word = np.concatenate([[False], ~SPACES[data], [False]])
        begins, finishes = word[1:-1] & ~word[:-2], word[1:-1] & ~word[2:]
        cut = edge[(edge > 0) & (edge < len(data))]
        begins[cut] |= word[1:-1][cut]
        finishes[cut - 1] |= word[1:-1][cut - 1]
        start, end = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[data] * _powers(STEP, len(data)))])
        inverse = np.uint64(pow(int(STEP), -1, 1 << 64))
        hashes.append(mixed((total[end] - total[start]) * _powers(inverse, len(data) + 1)[start]))
        counts.append(np.diff(np.searchsorted(start, edge)))
        at = stop
    return Words(np.concatenate(hashes), np.concatenate([[0], np.cumsum(np.concatenate(counts))]).astype(np.int64))


def in_buckets(docs: DataFrame) -> tuple[DataFrame, int]:
    """``bucket, id, text`` for ``id, text``, and the number of buckets."""
    total = docs.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    buckets = max(1, -(-total // BUCKET_BYTES))
    bucket = F.pmod(F.xxhash64("id", "text"), F.lit(buckets))
    return docs.select(bucket.alias("bucket"), "id", "text").repartition(buckets, "bucket"), buckets


@dataclass
class Distinct:
    """The distinct hashes of a bucket by owner, then by the first document that has them."""

    hashes: np.ndarray
    docs: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, docs: np.ndarray, owners: int) -> Distinct:
        """``docs`` gives the number of the document of each hash, in ascending order."""
        unique, first = np.unique(hashes, return_index=True)
        owner = ((unique >> np.uint64(32)) * np.uint64(owners) >> np.uint64(32)).astype(np.int64)
        order = np.lexsort((docs[first], owner))
        return cls(unique[order], docs[first][order], owner[order])

    def parts(self, owners: int) -> Iterator[tuple[int, slice]]:
        edges = np.searchsorted(self.owners, np.arange(owners + 1))
        return ((o, slice(a, b)) for o, (a, b) in enumerate(zip(edges, edges[1:], strict=False)) if b > a)


def answered(
    texts: DataFrame, owners: int, distinct: Callable[[pa.Table], tuple[Distinct, np.ndarray]], by_order: bool
) -> DataFrame:
    """``bucket, owner, bits``: whether another bucket has the hash.

    With ``by_order``, only a document of smaller id counts; ``distinct``
    returns the hashes of a bucket and the ids of its documents.  Without it
    32 bits of a hash are sent, so about one answer in a thousand is a false yes.
    """

    def ask(table: pa.Table) -> pa.Table:
        found, ids = distinct(table)
        rows = []
        for owner, part in found.parts(owners):
            hashes = found.hashes[part]
            docs, counts = np.unique(found.docs[part], return_counts=True) if by_order else (np.empty(0, int), np.empty(0, int))
            sent = hashes if by_order else hashes.astype(np.uint32)
            rows.append((owner, sent.tobytes(), ids[docs].astype(np.int64).tobytes(), counts.astype(np.uint32).tobytes()))
        owner, hashes, docs, counts = zip(*rows, strict=True) if rows else ((), (), (), ())
        bucket = [table["bucket"][0].as_py()] * len(rows)
        columns = [pa.array(bucket, pa.int64()), pa.array(owner, pa.int64()), *[pa.array(x, pa.binary()) for x in (hashes, docs, counts)]]
        return pa.table(columns, names=["bucket", "owner", "hashes", "docs", "counts"])

    def answer(table: pa.Table) -> pa.Table:
        kind = np.uint64 if by_order else np.uint32
        parts = [np.frombuffer(x, kind) for x in table["hashes"].to_pylist()]
        hashes, edges = np.concatenate(parts), np.cumsum([0, *map(len, parts)])
        order = np.argsort(hashes, kind="stable")
        ranked = hashes[order]
        starts = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
        lengths = np.diff(np.append(starts, len(ranked)))
        yes = np.zeros(len(hashes), bool)
        if by_order:
            ids = np.concatenate(
                [np.repeat(np.frombuffer(d, np.int64), np.frombuffer(c, np.uint32)) for d, c in zip(table["docs"].to_pylist(), table["counts"].to_pylist(), strict=True)]
            )[order]
            yes[order] = ids > np.repeat(np.minimum.reduceat(ids, starts), lengths)
        else:
            yes[order] = np.repeat(lengths > 1, lengths)
        bits = [np.packbits(yes[a:b]).tobytes() for a, b in zip(edges, edges[1:], strict=False)]
        return pa.table([table["bucket"], table["owner"], pa.array(bits, pa.binary())], names=["bucket", "owner", "bits"])

    asked = texts.groupBy("bucket").applyInArrow(ask, "bucket long, owner long, hashes binary, docs binary, counts binary")
    return asked.groupBy("owner").applyInArrow(answer, "bucket long, owner long, bits binary")


def bits_of(answers: pa.Table, found: Distinct, owners: int) -> np.ndarray:
    """The answers for the hashes of a bucket, in their order."""
    given = dict(zip(answers["owner"].to_pylist(), answers["bits"].to_pylist(), strict=True))
    out = np.zeros(len(found.hashes), bool)
    for owner, part in found.parts(owners):
        out[part] = np.unpackbits(np.frombuffer(given[owner], np.uint8), count=part.stop - part.start).astype(bool)
    return out
