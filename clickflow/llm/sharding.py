"""Shuffle a corpus into shards in two passes, with memory for one bucket at a time.

Pass one scatters the records into buckets of a chosen size by a seeded hash.
Pass two gives each bucket a Fisher-Yates shuffle of its own and writes it.
The shard of a record depends on its id and the number of shards only
(highest random weight), so a further shard takes records from the others and
moves none between them.

Defined results: a null id has a shard like any other; a null text has 0
bytes; rows equal in every column meet in one bucket; an empty table gives no
shards.  Columns of any name pass through, except that ``shard`` and ``slot``
are replaced.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.llm.common import text_or_empty


def shard_of(key: str, shards: int, seed: int = 0) -> Column:
    """The shard whose hash with the key is the largest."""
    draws = [F.struct(F.xxhash64(F.lit(s), F.lit(seed), F.col(key)).alias("draw"), F.lit(s).alias("shard")) for s in range(shards)]
    return (F.greatest(*draws) if shards > 1 else draws[0]).shard


def shuffled_shards(
    docs: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = 16 << 20, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, the place of the record in its shard from 0."""
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    docs = docs.select(*[f"`{c}`" for c in kept])
    total = docs.agg(F.sum(F.octet_length(text_or_empty(text)) + 64)).first()[0] or 0
    per_shard = max(1, -(-total // (bucket_bytes * shards)))
    placed = docs.select(
        F.struct(*[f"`{c}`" for c in kept]).alias("record"),
        F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in kept]).alias("draw"),
        shard_of(key, shards, seed).alias("shard"),
    ).withColumn("bucket", F.col("shard") * F.lit(per_shard) + F.pmod("draw", F.lit(per_shard)))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("shard", "bucket")
        .agg(F.count("*").alias("rows"))
        .select("bucket", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    )
    record = placed.schema["record"].dataType
    out = T.StructType([T.StructField("record", record), T.StructField("shard", T.IntegerType()), T.StructField("slot", T.LongType())])

    def shuffle_bucket(rows: pa.Table) -> pa.Table:
        rows = rows.take(pa.array(np.argsort(rows["draw"].to_numpy(), kind="stable")))  # the same order on every run
        bucket, start = rows["bucket"][0].as_py(), rows["start"][0].as_py()
        order = np.random.default_rng([seed, bucket]).permutation(len(rows))
        slots = pa.array(np.arange(start, start + len(rows)))
        return pa.table({"record": rows["record"].take(pa.array(order)), "shard": rows["shard"], "slot": slots})

    shuffled = placed.join(starts, "bucket").groupBy("bucket").applyInArrow(shuffle_bucket, out)
    return shuffled.select("record.*", "shard", "slot")


def write_shards(shuffled: DataFrame, path: str) -> None:
    """Write one folder per shard; the files of a shard hold its records by slot."""
    shuffled.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
