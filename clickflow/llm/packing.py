"""Pack tokenized documents into training sequences with little padding.

Documents longer than a sequence are cut into whole sequences and one rest.
What remains are items shorter than a sequence, packed by linear grouping:

1. the large ones are sorted by length and cut into groups of equal
   cardinality, and every length is rounded up to the largest of its group;
2. with so few sizes, the fullest combination of the sizes still left is
   found exactly and used as often as they allow, until none is left;
3. the combinations take actual documents in place of rounded ones, which can
   only make room;
4. the small items, and then the items of the emptiest sequences, go by best
   fit into the room there is.

Items are packed in groups of about ``GROUP_ITEMS`` by a hash, each in one
task; a group wastes at most a part of its last sequences.

Defined results: a null or empty text is the closing token alone; equal rows
are packed each for itself; an empty table packs nothing.
"""

from __future__ import annotations

import os
import zlib
from base64 import b64decode
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_ITEMS = 100_000
SIZES = 400
#: Items up to this share of a sequence are small.
SMALL = 1 / 16

#: How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, draw long"


def byte_encoder(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a file of ranks: lines of a base64 token and its id."""
    merges = {b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})


def token_pieces(docs: DataFrame, ranks: bytes, end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """Token ranges of each document of ``doc_id, text``, none longer than ``capacity``.

    The first piece of a long document takes the rest, the others are full.
    ``ids_crc32`` is the checksum of the piece's little-endian 32-bit ids.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = byte_encoder(ranks)
        for batch in batches:
            rows = []
            for row, (doc_id, text) in enumerate(zip(batch["doc_id"].astype("Int64"), batch["text"], strict=True)):
                ids = np.append(np.asarray(encoder.encode_ordinary(text or ""), "<u4"), np.uint32(end_id)).astype("<u4")
                at, piece = 0, 0
                while at < len(ids):
                    end = at + ((len(ids) - at - 1) % capacity + 1 if at == 0 else capacity)
                    crc = zlib.crc32(ids[at:end].tobytes())
                    rows.append((doc_id, piece, at, end - at, crc, zlib.crc32(f"{doc_id} {piece} {row}".encode(), crc)))
                    at, piece = end, piece + 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "draw"]).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(cut, PIECES)


def fullest(sizes: np.ndarray, left: np.ndarray, capacity: int) -> np.ndarray:
    """How many of each size make the fullest sequence around one item of the largest size left.

    ``sizes`` descend, and no more of a size is used than ``left``.  Of equally
    full combinations, one of few large items is taken.
    """
    first = int(np.flatnonzero(left)[0])
    capacity -= int(sizes[first])
    left = left.copy()
    left[first] -= 1
    made_by = np.full(capacity + 1, -1)
    made_by[0] = len(sizes)
    for k in np.flatnonzero(left * (sizes <= capacity)):
        size, reach = sizes[k], made_by >= 0
        for _ in range(int(min(left[k], capacity // size))):
            new = np.zeros_like(reach)
            new[size:] = reach[:-size]
            new &= made_by < 0
            if not new.any():
                break
            made_by[new] = k
            reach = new
    total, counts = int(np.flatnonzero(made_by >= 0)[-1]), np.zeros(len(sizes), int)
    counts[first] = 1
    while total:
        counts[made_by[total]] += 1
        total -= int(sizes[made_by[total]])
    return counts


def pack_lengths(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The sequence of each length, from 0; no sequence exceeds ``capacity``."""
    order = np.argsort(-lengths, kind="stable")
    large = order[lengths[order] > capacity * SMALL]
    groups = [g for g in np.array_split(large, min(SIZES, max(1, len(large)))) if len(g)]
    sizes = np.array([lengths[g[0]] for g in groups], int)
    left = np.array([len(g) for g in groups], int)
    taken, bins = np.zeros(len(groups), int), []
    while left.any():
        counts = fullest(sizes, left, capacity)
        used = np.flatnonzero(counts)
        times = int((left[used] // counts[used]).min())
        for _ in range(times):
            members = []
            for k in used:
                members.extend(groups[k][taken[k] : taken[k] + counts[k]])
                taken[k] += counts[k]
            bins.append(members)
        left[used] -= times * counts[used]
    room = [capacity - int(lengths[b].sum()) for b in bins]
    # the emptiest sequences are taken apart and packed again, with the small items
    loose = list(order[len(large) :])
    for b in sorted(range(len(bins)), key=lambda b: -room[b])[: len(bins) // 20]:
        loose.extend(bins[b])
        bins[b], room[b] = [], capacity
    spare = sorted((r, b) for b, r in enumerate(room) if bins[b])
    for item in sorted(loose, key=lambda i: -lengths[i]):
        size = int(lengths[item])
        at = bisect_left(spare, (size, -1))
        if at < len(spare):
            r, b = spare.pop(at)
        else:
            r, b = capacity, len(bins)
            bins.append([])
        bins[b].append(item)
        insort(spare, (r - size, b))
    out = np.empty(len(lengths), int)
    for number, members in enumerate(b for b in bins if b):
        out[members] = number
    return out


def packed(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``."""
    groups = max(1, -(-pieces.count() // GROUP_ITEMS))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["draw", "doc_id", "piece"], kind="stable", ignore_index=True)
        full = group["length"].to_numpy() == capacity
        number = np.empty(len(group), int)
        number[~full] = pack_lengths(group.loc[~full, "length"].to_numpy(), capacity)
        number[full] = np.arange(full.sum()) + (~full).sum()
        group["sequence_id"] = number + (int(group["part"][0]) << 32)
        group["offset"] = group.groupby("sequence_id")["length"].cumsum() - group["length"]
        return group.drop(columns=["part", "draw"])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return pieces.withColumn("part", F.pmod(F.xxhash64("draw"), F.lit(groups))).groupBy("part").applyInPandas(pack, schema)


def read_ranks(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The vocabulary file, about a megabyte, as the tasks get it."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()
