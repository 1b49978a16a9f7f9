"""Distribution statistics: correlations, box plots, outliers, histograms,
kernel densities and scatter points.

Each statistic runs as one or two global aggregates over the lines. Where a
second pass needs the first pass's numbers (fences, bin edges, bandwidth),
only that one aggregate row reaches the driver and comes back as literals,
so the second pass is a plain filter/aggregate with no join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_mart.operators.quantiles import exact_quantiles
from retail_mart.session import materialize


CORRELATION_COLUMNS = ("sales", "quantity", "discount", "profit", "shipping_days", "profit_margin")
BOX_COLUMNS = ("sales", "profit", "discount")
DISTRIBUTION_COLUMNS = ("sales", "profit")


def _d(c: str) -> Column:
    return F.col(c).cast("double")


def correlation_matrix(df: DataFrame, cols: Sequence[str] = CORRELATION_COLUMNS) -> DataFrame:
    """Pearson correlation of every ordered pair of ``cols`` (diagonal
    included). Each pair uses the rows where both values are present; a
    constant column or fewer than two rows gives NULL.

    Two passes over the projected columns: the first finds each column's
    mean; the second sums centred values, their squares and cross products
    per pair (plain sums, which aggregate fast and stay accurate because
    the values are centred).
    """
    cols = list(cols)
    vals = materialize(df.select(*[_d(c).alias(c) for c in cols]))
    means = vals.agg(*[F.avg(c).alias(c) for c in cols]).first()
    centred = {c: F.col(c) - F.lit(means[c] if means[c] is not None else 0.0) for c in cols}
    aggs = []
    for i, x in enumerate(cols):
        for j, y in enumerate(cols):
            if j < i:
                continue
            both = F.col(x).isNotNull() & F.col(y).isNotNull()
            cx, cy = F.when(both, centred[x]), F.when(both, centred[y])
            k = f"{i}_{j}"
            aggs += [F.count_if(both).alias(f"n_{k}"), F.sum(cx).alias(f"sx_{k}"), F.sum(cy).alias(f"sy_{k}"),
                     F.sum(cx * cx).alias(f"sxx_{k}"), F.sum(cy * cy).alias(f"syy_{k}"),
                     F.sum(cx * cy).alias(f"sxy_{k}"),
                     ((F.min(cx) < F.max(cx)) & (F.min(cy) < F.max(cy))).alias(f"varies_{k}")]
    sums = vals.agg(*aggs).first()
    rows = []
    for i, x in enumerate(cols):
        for j, y in enumerate(cols):
            k = f"{min(i, j)}_{max(i, j)}"
            n = sums[f"n_{k}"]
            corr = None
            if n >= 2 and sums[f"varies_{k}"]:
                sx, sy = sums[f"sx_{k}"], sums[f"sy_{k}"]
                vxx = sums[f"sxx_{k}"] - sx * sx / n
                vyy = sums[f"syy_{k}"] - sy * sy / n
                cxy = sums[f"sxy_{k}"] - sx * sy / n
                if vxx > 0 and vyy > 0:
                    corr = 1.0 if i == j else max(-1.0, min(1.0, cxy / math.sqrt(vxx * vyy)))
            rows.append((x, y, corr))
    return df.sparkSession.createDataFrame(rows, "col_x string, col_y string, corr double")


def _quartiles(df: DataFrame, cols: Sequence[str], exact: bool, accuracy: int = 10000) -> dict[str, dict]:
    """min, q1, median, q3 and max of each column. Exact quartiles come from
    bounded-memory order statistics (:mod:`quantiles`); approximate ones
    from ``percentile_approx`` in the same pass as the extremes."""
    ps = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    aggs = []
    for c in cols:
        x = _d(c)
        aggs += [F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
        if not exact:
            aggs.append(F.percentile_approx(x, ps, accuracy).alias(f"{c}__q"))
    row = df.agg(*aggs).first()
    out = {}
    for c in cols:
        q = exact_quantiles(df, c, [0.25, 0.5, 0.75]) if exact else (row[f"{c}__q"] or [None, None, None])
        out[c] = {"min": row[f"{c}__min"], "max": row[f"{c}__max"], "q1": q[0], "median": q[1], "q3": q[2]}
    return out


def fences(q1: float, q3: float, whis: float) -> tuple[float, float]:
    iqr = q3 - q1
    return q1 - whis * iqr, q3 + whis * iqr


def boxplot_stats(df: DataFrame, cols: Sequence[str] = BOX_COLUMNS, whis: float = 1.5) -> DataFrame:
    """Tukey box figures per column: exact interpolated quartiles, extremes,
    whisker ends (furthest values within ``whis`` IQRs) and outlier count.

    The projected columns are materialized once; extremes come from one
    aggregate, exact quartiles from bounded-memory order statistics, and a
    last pass finds the whiskers and counts outliers with the fences as
    literals.
    """
    cols = list(cols)
    df = materialize(df.select(*[_d(c).alias(c) for c in cols]))
    stats = _quartiles(df, cols, exact=True)
    aggs = []
    for c in cols:
        s = stats[c]
        x = _d(c)
        if s["q1"] is None:
            lo = hi = None
        else:
            lo, hi = fences(s["q1"], s["q3"], whis)
        aggs += [
            F.min(F.when(x >= F.lit(lo), x)).alias(f"{c}__wlo"),
            F.max(F.when(x <= F.lit(hi), x)).alias(f"{c}__whi"),
            F.count_if((x < F.lit(lo)) | (x > F.lit(hi))).alias(f"{c}__out"),
        ]
    row = df.agg(*aggs).first()
    rows = [
        (c, stats[c]["min"], stats[c]["q1"], stats[c]["median"], stats[c]["q3"], stats[c]["max"],
         row[f"{c}__wlo"], row[f"{c}__whi"], int(row[f"{c}__out"] or 0))
        for c in cols
    ]
    schema = ("column_name string, min double, q1 double, median double, q3 double, max double, "
              "whisker_lo double, whisker_hi double, n_outliers bigint")
    return df.sparkSession.createDataFrame(rows, schema)


def approx_boxplot_stats(df: DataFrame, cols: Sequence[str] = BOX_COLUMNS, accuracy: int = 10000) -> DataFrame:
    """Exact extremes with approximate quartiles (``percentile_approx``,
    rank error at most n / ``accuracy``) in one bounded-memory pass."""
    cols = list(cols)
    stats = _quartiles(df, cols, exact=False, accuracy=accuracy)
    rows = [(c, stats[c]["min"], stats[c]["q1"], stats[c]["median"], stats[c]["q3"], stats[c]["max"]) for c in cols]
    return df.sparkSession.createDataFrame(
        rows, "column_name string, min double, q1 double, median double, q3 double, max double"
    )


def outlier_rows(df: DataFrame, col: str = "sales", whis: float = 1.5, id_col: str = "row_id") -> DataFrame:
    """Lines whose value lies strictly beyond the box-plot fences, marked
    'low' or 'high'."""
    df = materialize(df.select(id_col, _d(col).alias(col)))
    s = _quartiles(df, [col], exact=True)[col]
    x = _d(col)
    if s["q1"] is None:
        return df.select(F.col(id_col), x.alias("value"), F.lit(None).cast("string").alias("side")).limit(0)
    lo, hi = fences(s["q1"], s["q3"], whis)
    side = F.when(x < F.lit(lo), F.lit("low")).when(x > F.lit(hi), F.lit("high"))
    return df.select(F.col(id_col), x.alias("value"), side.alias("side")).where(F.col("side").isNotNull())


def group_outlier_rows(df: DataFrame, value: str = "shipping_days", by: str = "ship_mode", whis: float = 1.5,
                       id_cols: Sequence[str] = ("row_id", "order_id")) -> DataFrame:
    """Lines whose whole-number ``value`` lies strictly beyond the box-plot
    fences of their ``by`` group, with the fences, marked 'low' or 'high'.

    Lines are counted per group and value before anything is ordered, so a
    window runs over a group's distinct numbers, not over its lines.
    """
    lines = materialize(df.select(*id_cols, by, value).where(F.col(value).isNotNull()), "group_values")
    running = Window.partitionBy(by).orderBy(value)
    counts = lines.groupBy(by, value).agg(F.count(F.lit(1)).alias("n")).select(
        by, F.col(value).cast("double").alias("x"), F.sum("n").over(running).alias("end"),
        F.sum("n").over(Window.partitionBy(by)).alias("total"))

    def at(position: Column) -> Column:
        """The value at a 0-based place among the group's sorted lines."""
        return F.min(F.when(F.col("end") > position, F.col("x")))

    def quantile(p: float) -> Column:
        place = F.lit(p) * (F.col("total") - 1)
        low = at(F.floor(place))
        return low + F.max(place - F.floor(place)) * (at(F.ceil(place)) - low)

    spread = F.col("q3") - F.col("q1")
    fenced = counts.groupBy(by).agg(quantile(0.25).alias("q1"), quantile(0.75).alias("q3")).select(
        F.col(by).alias("group"), (F.col("q1") - whis * spread).alias("lower_fence"),
        (F.col("q3") + whis * spread).alias("upper_fence"))
    side = F.when(F.col(value) > F.col("upper_fence"), "high").when(F.col(value) < F.col("lower_fence"), "low")
    return lines.join(fenced, F.col(by).eqNullSafe(F.col("group"))).select(
        *id_cols, by, value, "lower_fence", "upper_fence", side.alias("side")).where(F.col("side").isNotNull())


def _long_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value) pairs of the non-NULL values of ``cols``."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), _d(c).alias("value")) for c in cols])
    return df.select(F.inline(pairs)).where(F.col("value").isNotNull())


def _ranges(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple]:
    aggs = []
    for c in cols:
        aggs += [F.min(_d(c)).alias(f"{c}__lo"), F.max(_d(c)).alias(f"{c}__hi"), F.count(_d(c)).alias(f"{c}__n"),
                 F.stddev_samp(_d(c)).alias(f"{c}__sd")]
    row = df.agg(*aggs).first()
    return {c: (row[f"{c}__lo"], row[f"{c}__hi"], row[f"{c}__n"], row[f"{c}__sd"]) for c in cols}


def histogram(df: DataFrame, cols: Sequence[str] = DISTRIBUTION_COLUMNS, bins: int = 50) -> DataFrame:
    """Equal-width histograms over [min, max] (widened by 0.5 each side for
    a constant column); the last bin is closed, empty bins are kept."""
    cols = list(cols)
    df = materialize(df.select(*[_d(c).alias(c) for c in cols]))
    ranges = _ranges(df, cols)
    present = [c for c in cols if ranges[c][0] is not None]
    spark = df.sparkSession
    edges = {}
    for c in present:
        lo, hi = ranges[c][0], ranges[c][1]
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        edges[c] = (lo, hi)
    spine_rows = [
        (c, b, lo + b * ((hi - lo) / bins), hi if b == bins - 1 else lo + (b + 1) * ((hi - lo) / bins))
        for c, (lo, hi) in edges.items()
        for b in range(bins)
    ]
    spine = spark.createDataFrame(spine_rows, "column_name string, bin int, lo double, hi double")
    if not present:
        return spine.withColumn("n", F.lit(0).cast("bigint"))
    vals = _long_values(df, present)
    lo_of = F.create_map(*[x for c, (lo, _) in edges.items() for x in (F.lit(c), F.lit(lo))])[F.col("column_name")]
    hi_of = F.create_map(*[x for c, (_, hi) in edges.items() for x in (F.lit(c), F.lit(hi))])[F.col("column_name")]
    width = (hi_of - lo_of) / bins
    raw = F.least(F.lit(bins - 1), F.greatest(F.lit(0), F.floor((F.col("value") - lo_of) / width).cast("int")))
    # Nudge values that floating-point division put next to their bin.
    fixed = (
        F.when((raw > 0) & (F.col("value") < lo_of + raw * width), raw - 1)
        .when((raw < bins - 1) & (F.col("value") >= lo_of + (raw + 1) * width), raw + 1)
        .otherwise(raw)
    )
    counts = vals.select("column_name", fixed.alias("bin")).groupBy("column_name", "bin").agg(
        F.count(F.lit(1)).alias("n"))
    return spine.join(counts, on=["column_name", "bin"], how="left").select(
        "column_name", "bin", "lo", "hi", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def kde_density(df: DataFrame, cols: Sequence[str] = DISTRIBUTION_COLUMNS, gridsize: int = 200,
                bins: int = 50) -> DataFrame:
    """Gaussian kernel density (Scott's bandwidth s * n^(-1/5)) on a
    ``gridsize``-point grid from min to max, plus the density scaled to the
    counts of a ``bins``-bin histogram.

    Equal values are counted together first; each distinct value then adds
    its kernel to every grid point inside the task, and only ``gridsize``
    partial sums per task are shuffled.
    """
    cols = list(cols)
    schema = "column_name string, i int, x double, density double, scaled_count double"
    counts = materialize(_long_values(df, cols).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("w")))
    first = {r["column_name"]: r for r in counts.groupBy("column_name").agg(
        F.sum("w").alias("n"), (F.sum(F.col("w") * F.col("value")) / F.sum("w")).alias("mean"),
        F.min("value").alias("lo"), F.max("value").alias("hi")).collect()}
    mean_of = {c: r["mean"] for c, r in first.items()}
    ss = {} if not mean_of else {r["column_name"]: r["ss"] for r in counts.groupBy("column_name").agg(
        F.sum(F.col("w") * (F.col("value") - F.create_map(*[x for c, m in mean_of.items() for x in (
            F.lit(c), F.lit(m))])[F.col("column_name")]) ** 2).alias("ss")).collect()}
    usable = {}
    for c, r in first.items():
        n = r["n"]
        if n >= 2 and r["lo"] != r["hi"] and ss.get(c, 0) > 0:
            usable[c] = (r["lo"], r["hi"], n, math.sqrt(ss[c] / (n - 1)))
    if not usable:
        return df.sparkSession.createDataFrame([], schema)
    vals = counts.where(F.col("column_name").isin(list(usable)))

    params = {c: (float(r[0]), float(r[1]), float(r[2]), float(r[3] * r[2] ** (-0.2))) for c, r in usable.items()}
    partial = vals.mapInPandas(partial_kernel_sums(params, gridsize), "column_name string, i int, k double")
    sums = partial.groupBy("column_name", "i").agg(F.sum("k").alias("k"))
    rows = []
    spark = df.sparkSession
    for c, (a, b, n, h) in params.items():
        for i in range(gridsize):
            rows.append((c, i, a + i * ((b - a) / (gridsize - 1)), n, h, (b - a)))
    grid = spark.createDataFrame(rows, "column_name string, i int, x double, n double, h double, span double")
    density = F.col("k") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))
    return grid.join(sums, ["column_name", "i"], "left").select(
        "column_name", "i", "x", density.alias("density"), (density * F.col("n") * F.col("span") / bins).alias(
            "scaled_count"))


def partial_kernel_sums(params: dict[str, tuple[float, float, float, float]], gridsize: int):
    """Per task: the weighted Gaussian kernel sums of the task's distinct
    values at every grid point, as ``gridsize`` rows per column. Values are
    processed in blocks, so memory stays at one block by ``gridsize``."""

    def run(batches):
        import numpy as np
        import pandas as pd

        grids = {c: a + np.arange(gridsize) * ((b - a) / (gridsize - 1)) for c, (a, b, _, _) in params.items()}
        acc = {c: np.zeros(gridsize) for c in params}
        for pdf in batches:
            for c, part in pdf.groupby("column_name"):
                h = params[c][3]
                v, w = part["value"].to_numpy(), part["w"].to_numpy(dtype=float)
                for start in range(0, len(v), 4096):
                    z = (grids[c][:, None] - v[None, start:start + 4096]) / h
                    acc[c] += np.exp(-0.5 * z * z) @ w[start:start + 4096]
        yield pd.DataFrame({
            "column_name": [c for c in params for _ in range(gridsize)],
            "i": np.tile(np.arange(gridsize, dtype=np.int32), len(params)),
            "k": np.concatenate([acc[c] for c in params]) if params else np.zeros(0),
        })

    return run


SCATTER_PAIRS = {"sales_profit": ("sales", "profit"), "discount_profit": ("discount", "profit")}


def scatter_points(df: DataFrame, pairs: dict[str, tuple[str, str]] | None = None, hue: str = "category",
                   id_col: str = "row_id") -> DataFrame:
    """Points of each scatter chart: x, y as doubles, the hue, and whether
    the line makes a loss; lines missing x or y are left out of that chart."""
    pairs = pairs or SCATTER_PAIRS
    structs = [
        F.struct(F.lit(name).alias("pair"), _d(x).alias("x"), _d(y).alias("y"))
        for name, (x, y) in pairs.items()
    ]
    exploded = df.select(F.col(id_col).alias("row_id"), F.col(hue).alias("hue"), F.inline(F.array(*structs)))
    return exploded.where(F.col("x").isNotNull() & F.col("y").isNotNull()).select(
        "pair", "row_id", "x", "y", "hue", (F.col("y") < 0).alias("is_loss")
    )


def sample_flag(id_col: Column, fraction: float, seed: int) -> Column:
    """Repeatable Bernoulli draw from a line's id: the same id and seed
    always give the same answer, whatever the partitioning."""
    if fraction >= 1.0:
        return F.lit(True)
    u = F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(1 << 53)).cast("double") / float(1 << 53)
    return u < F.lit(fraction)


def sampled_scatter_points(points: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable sample of scatter points; each line is kept with
    probability ``fraction``, decided by its row id alone, in every chart."""
    return points.where(sample_flag(F.col("row_id"), fraction, seed))
