"""Connected components of links that no single machine can hold."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_mart.session import materialize, ship_package


def local_components(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of some links and the smallest node that each reaches through them."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[:len(a)], ends[len(a):]
    low = np.arange(len(nodes))
    while len(left):
        x, y = low[left], low[right]
        open_ = x != y
        if not open_.any():
            break
        left, right = left[open_], right[open_]
        x, y = x[open_], y[open_]
        np.minimum.at(low, np.maximum(x, y), np.minimum(x, y))
        while (low != low[low]).any():
            low = low[low]
    return nodes, nodes[low]


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewest links that connect the same nodes: each to its smallest."""
    nodes, low = local_components(a, b)
    return nodes[nodes != low], low[nodes != low]


def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a task's links by a forest, a million at a time."""
    a, b = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        a, b = np.r_[a, batch["a"].to_numpy()], np.r_[b, batch["b"].to_numpy()]
        if len(a) > 1_000_000:
            a, b = forest(a, b)
            if len(a) > 500_000:
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])
                a, b = a[:0], b[:0]
    a, b = forest(a, b)
    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def connected_components(links: DataFrame) -> DataFrame:
    """(a, b) long links -> (node, component): the smallest node reachable.

    Tasks first shrink their own links to forests. Then every node hands its
    neighbours the smallest node it knows, to larger neighbours and to smaller
    ones in turn, until all links point at a smallest node. A node's links are
    only ever joined with one row, so a hub needs no task of its own. Nodes
    without links have no row.
    """
    ship_package(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    # Links often come from a Python step. Written first, they leave it to one worker a task, not two with their memory.
    links = materialize(links, "found_links")
    links = materialize(links.mapInArrow(contract, "a long, b long").distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state or not now[0]:
            return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).unionAll(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        down = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = down.groupBy("a").agg(F.min("b").alias("least"))
        up = down.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("l"))
        links = materialize(up.select("l.a", "l.b").where("a <> b").distinct(), "links")
