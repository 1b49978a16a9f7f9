"""Exact quantiles with bounded memory.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, so a global quantile over a huge column lands whole in
one task. Here the values are counted, dealt over partitions by value range
and added up partition by partition; only the partitions that hold a wanted
rank are sorted, and only the values at those ranks are fetched.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_mart.session import materialize


def order_statistics(values: DataFrame, col: str, ranks: Sequence[int]) -> dict[int, float]:
    """The values at 0-based ``ranks`` of the sorted non-NULL ``col``."""
    counts = values.select(F.col(col).cast("double").alias("x")).where("x is not null").groupBy("x").agg(F.count("*").alias("n"))
    parts = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = materialize(counts.repartitionByRange(parts, "x").withColumn("part", F.spark_partition_id()), "value_counts")
    # One row per partition.
    totals = sorted(tuple(r) for r in counts.groupBy("part").agg(F.sum("n")).collect())
    ends = list(accumulate(n for _, n in totals))
    wanted: dict[int, list[int]] = {}  # partition -> ranks within it
    for rank in ranks:
        i = next(i for i, end in enumerate(ends) if rank < end)
        wanted.setdefault(i, []).append(rank)
    end = F.sum("n").over(Window.partitionBy("part").orderBy("x"))
    placed = counts.where(F.col("part").isin([totals[i][0] for i in wanted])).withColumn("end", end)
    hit, before = F.lit(False), {}
    for i, own in wanted.items():
        before[totals[i][0]] = ends[i] - totals[i][1]
        for rank in own:
            inside = rank - before[totals[i][0]]
            hit = hit | ((F.col("part") == totals[i][0]) & (F.col("end") > inside) & (F.col("end") - F.col("n") <= inside))
    found = [(before[r["part"]] + r["end"] - r["n"], before[r["part"]] + r["end"], r["x"]) for r in placed.where(hit).collect()]
    return {rank: next(x for start, stop, x in found if start <= rank < stop) for rank in ranks}


def exact_quantiles(values: DataFrame, col: str, probs: Sequence[float]) -> list[float | None]:
    """Percentiles of the non-NULL ``col`` with linear interpolation: for n
    sorted values, percentile p lies at position p * (n - 1)."""
    n = values.where(F.col(col).isNotNull()).count()
    if n == 0:
        return [None for _ in probs]
    positions = [p * (n - 1) for p in probs]
    ranks = set()
    for pos in positions:
        ranks.add(int(math.floor(pos)))
        ranks.add(min(int(math.floor(pos)) + 1, n - 1))
    at = order_statistics(values, col, sorted(ranks))
    out = []
    for pos in positions:
        k = int(math.floor(pos))
        lo, hi = at[k], at[min(k + 1, n - 1)]
        out.append(lo + (pos - k) * (hi - lo))
    return out
