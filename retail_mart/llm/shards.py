"""Shards of near-equal bytes by differencing.

Rows with equal texts stay together. Each group starts as a partial partition
that has all its bytes in one shard. The two partial partitions with the
largest spread are combined again and again, the largest shard of one with the
smallest of the other, so big groups cancel each other out.

However many groups there are, the differencing itself deals with a bounded
number of items: groups too small to matter for the balance are bundled by hash
first, and only large groups stand alone.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_mart.llm.tasks import read_documents
from retail_mart.session import materialize, ship_package

SHARDS = 40
ROW_BYTES = 16  # stored beside each text
CHUNK_ROWS = 50_000  # rows of a shard that one task numbers
ITEMS = 16_384  # bundles of small groups, and at most as many large groups


def difference(sums: np.ndarray) -> np.ndarray:
    """Combine partial partitions, one per row of ``sums`` (bytes by shard).

    Returns, for each row and shard of it, the shard of the whole where it ends.
    """
    n, k = sums.shape
    order = np.argsort(-sums, axis=1, kind="stable")
    nodes = [row for row in np.take_along_axis(sums, order, axis=1)]
    heap = [(-int(row[0] - row[-1]), i) for i, row in enumerate(nodes)]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        joined = nodes[a] + nodes[b][::-1]
        by_size = np.argsort(-joined, kind="stable")
        rank = np.empty(k, np.int64)
        rank[by_size] = np.arange(k)
        merges.append((a, b, rank))
        nodes[a] = nodes[b] = None
        nodes.append(joined[by_size])
        heapq.heappush(heap, (-int(nodes[-1][0] - nodes[-1][-1]), len(nodes) - 1))
    place: list[np.ndarray | None] = [None] * len(nodes)
    place[-1] = np.arange(k)
    for node in range(len(nodes) - 1, n - 1, -1):
        a, b, rank = merges[node - n]
        place[a] = place[node][rank]
        place[b] = place[node][rank][::-1]
        place[node] = None
    out = np.empty((n, k), np.int64)
    np.put_along_axis(out, order, np.stack(place[:n]), axis=1)
    return out


def shard_groups(groups: DataFrame, shards: int) -> DataFrame:
    """(key, bytes) -> (key, shard); keys are distinct."""
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    # Large groups stand alone; there cannot be more than ITEMS of them.
    small = F.col("bytes") * ITEMS <= total
    items = groups.withColumn("large", F.when(~small, F.col("key"))).withColumn("item", F.when(small, F.pmod(F.xxhash64("key"), F.lit(ITEMS))).otherwise(-1))

    def place(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["bytes", "item", "large"], ascending=False, ignore_index=True)
        sums = np.zeros((len(frame), shards), np.int64)
        sums[:, 0] = frame["bytes"]
        return frame.assign(shard=difference(sums)[:, 0])[["large", "item", "shard"]]

    placed = items.groupBy("large", "item").agg(F.sum("bytes").alias("bytes")).withColumn("all", F.lit(0)).groupBy("all").applyInPandas(place, "large binary, item long, shard int")
    placed = materialize(placed, "shard_items")
    alone = placed.where("large is not null").select(F.col("large").alias("key"), "shard")
    return items.where(small).join(placed.where("large is null").select("item", "shard"), "item").select("key", "shard").unionAll(alone)


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Put every row into one of ``shards`` shards of near-equal bytes.

    Returns ``doc_id``, ``size`` (UTF-8 bytes and :data:`ROW_BYTES`),
    ``text_crc32``, ``law`` ("bytes"), ``shard``, ``slot`` (the row's place in
    its shard, from 0 without gaps) and ``grown_shard`` (null: adding a shard
    would deal all rows anew). Equal texts share a shard; a null text counts as
    empty. If one group holds more than its share of all bytes, its shard is as
    large as the group. Other columns are ignored; repeated rows each get a slot.
    """
    spark = docs.sparkSession
    ship_package(spark)
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    rows = materialize(docs.select("doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
                                   F.crc32(text).alias("text_crc32"), F.unhex(F.sha2(text, 256)).alias("key")), "shard_rows")
    n_rows = rows.count()
    placed = shard_groups(materialize(rows.groupBy("key").agg(F.sum("size").alias("bytes")), "shard_groups"), shards)
    # A shard's rows are numbered in chunks, which keeps each sort small.
    chunks = 1 + n_rows // (CHUNK_ROWS * shards)
    chunk = F.pmod(F.xxhash64("doc_id", F.monotonically_increasing_id()), F.lit(chunks))
    rows = materialize(rows.join(placed, "key").drop("key").withColumn("chunk", chunk), "shard_slots")
    sizes = rows.groupBy("shard", "chunk").count()
    starts = sizes.select("shard", "chunk", (F.sum("count").over(Window.partitionBy("shard").orderBy("chunk")) - F.col("count")).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy("doc_id"))
    return rows.withColumn("place", place).join(starts, ["shard", "chunk"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("start") + F.col("place") - 1).cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def shard_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Shard, slot and checksum of every document."""
    return assign_shards(read_documents(spark, folder))
