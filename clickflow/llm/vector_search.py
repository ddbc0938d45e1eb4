"""Exact top-k search by inner product with a KD-tree per shard.

Vectors are dealt into shards.  Each shard is split at the median of its
widest dimension until leaves are small, and every node keeps the tight box
around its vectors.  A block of queries visits the shards one after another:
it opens the node whose box promises the highest score first, drops the
queries that the box cannot help any more, and carries each query's k-th best
score on to the next shard.  A box can only be skipped when its bound is below
that score, so ties are found as well.

Defined results: vectors that are null, or hold null or non-finite parts, and
rows without an id take no part; of vectors of different lengths the shorter
one counts as padded with zeros; ties go to the smaller id; a query never
finds its own id; an empty table gives no rows.  Scores must stay below 2**53.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARD_ROWS = 8192
BLOCK_ROWS = 1024
LEAF_ROWS = 256
NO_ID = np.iinfo(np.int64).max

BLOCKS = "part long, ids binary, vectors binary, width int"


def block(ids: np.ndarray, vectors: list) -> tuple[bytes, bytes, int]:
    width = max(map(len, vectors))
    matrix = np.zeros((len(vectors), width))
    for row, vector in zip(matrix, vectors, strict=True):
        row[: len(vector)] = vector
    return ids.astype(np.int64).tobytes(), matrix.tobytes(), width


def blocks_of(vectors: DataFrame, rows: int) -> DataFrame:
    """``vec_id, vector`` as matrices of about ``rows`` rows."""
    parts = max(1, -(-vectors.count() // rows))

    def gather(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("vec_id", kind="stable")
        return pd.DataFrame([(group["part"].iloc[0], *block(group["vec_id"].to_numpy(), list(group["vector"])))])

    return vectors.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts))).groupBy("part").applyInPandas(gather, BLOCKS)


class Tree:
    """Nodes as ``(low, high, box)`` over rows ordered so that a node's rows are adjacent."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray):
        order = np.arange(len(ids))
        self.nodes, todo = {}, [(0, len(ids))]
        while todo:
            low, high = todo.pop()
            part = matrix[order[low:high]]
            least, most = part.min(0), part.max(0)
            self.nodes[low, high] = (least, most)
            if high - low > LEAF_ROWS:
                middle = (high - low) // 2
                wide = int(np.argmax(most - least))
                order[low:high] = order[low:high][np.argpartition(part[:, wide], middle, kind="introselect")]
                todo += [(low, low + middle), (low + middle, high)]
        self.ids, self.matrix = ids[order], matrix[order]

    def search(self, best: Best) -> None:
        """Best-first over the boxes, for all queries of ``best`` at once."""
        up, down = np.maximum(best.queries, 0), np.minimum(best.queries, 0)
        tick, everyone = 0, np.arange(len(best.queries))

        def entry(low: int, high: int, asking: np.ndarray) -> tuple:
            least, most = self.nodes[low, high]
            bound = up[asking] @ most + down[asking] @ least
            return -bound.max(initial=-np.inf), tick, low, high, asking, bound

        heap = [entry(0, len(self.ids), everyone)]
        while heap:
            _, _, low, high, asking, bound = heapq.heappop(heap)
            asking = asking[bound >= best.scores[asking, -1]]
            if not len(asking):
                continue
            if high - low <= LEAF_ROWS:
                best.offer(asking, self.ids[low:high], best.queries[asking] @ self.matrix[low:high].T)
                continue
            middle = low + (high - low) // 2
            for part in ((low, middle), (middle, high)):
                tick += 1
                heapq.heappush(heap, entry(*part, asking))


class Best:
    """The k best scores and ids so far for a block of queries."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries = ids, queries
        self.scores, self.found = np.full((len(ids), k), -np.inf), np.full((len(ids), k), NO_ID)

    def offer(self, asking: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        scores[self.ids[asking][:, None] == ids] = -np.inf
        better = (scores >= self.scores[asking, -1:]).any(1)
        asking, scores = asking[better], scores[better]
        scores = np.hstack([self.scores[asking], scores])
        found = np.hstack([self.found[asking], np.broadcast_to(ids, (len(asking), len(ids)))])
        first = np.lexsort((found, -scores), axis=-1)[:, : self.scores.shape[1]]
        self.scores[asking] = np.take_along_axis(scores, first, 1)
        self.found[asking] = np.take_along_axis(found, first, 1)

    def rows(self) -> pd.DataFrame:
        query, rank = np.nonzero(np.isfinite(self.scores))
        return pd.DataFrame(
            {
                "query_id": self.ids[query],
                "rank": (rank + 1).astype(np.int32),
                "vec_id": self.found[query, rank],
                "score": self.scores[query, rank].astype(np.int64),
            }
        )


def matrices(row, prefix: str, width: int) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(getattr(row, f"{prefix}ids"), np.int64)
    matrix = np.frombuffer(getattr(row, f"{prefix}vectors")).reshape(len(ids), -1)
    return ids, np.pad(matrix, ((0, 0), (0, width - matrix.shape[1])))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the k best ``vectors`` for each of ``queries``.

    Both tables hold ``vec_id`` and ``vector``, an array of whole numbers.
    """
    shards = blocks_of(vectors, SHARD_ROWS)
    asked = blocks_of(queries, BLOCK_ROWS).select(
        F.col("part").alias("asked"), F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"), F.col("width").alias("q_width")
    )
    blocks = max(1, -(-queries.count() // BLOCK_ROWS))
    visits = (
        shards.withColumn("asked", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))
        .join(asked, "asked")
        .repartition("asked")
        .sortWithinPartitions("asked", "part")
    )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, best = None, None
        for batch in batches:
            for row in batch.itertuples():
                width = max(row.width, row.q_width, 0 if best is None or row.asked != now else best.queries.shape[1])
                if row.asked != now:
                    if best is not None:
                        yield best.rows()
                    now, best = row.asked, Best(*matrices(row, "q_", width), k)
                best.queries = np.pad(best.queries, ((0, 0), (0, width - best.queries.shape[1])))
                Tree(*matrices(row, "", width)).search(best)
        if best is not None:
            yield best.rows()

    return visits.mapInPandas(search, "query_id long, rank int, vec_id long, score long")


def whole_vectors(table: DataFrame, scale: int = 64) -> DataFrame:
    """``vec_id, vector`` with every part as floor(scale * part), without unusable rows."""
    part = F.col("embedding")
    finite = F.forall(part, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.where(F.col("vec_id").isNotNull() & part.isNotNull() & finite & (F.size(part) > 0)).select(
        "vec_id", F.transform(part, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector")
    )
