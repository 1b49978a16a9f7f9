"""Profitability reports over the star schema and the analysis frame.

Every report is a grouped aggregate with partial (map-side) aggregation;
distinct order counts use Spark's two-level distinct aggregation, so a
category holding most lines is pre-reduced per task. Sums stay in decimal
and are exact; ratios are doubles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_mart.functions import divide_or_null
from retail_mart.operators.star import join_products
from retail_mart.schema import MONEY_SUM
from retail_mart.session import materialize


def money_sum(col: str) -> Column:
    """Exact decimal(22,4) sum."""
    return F.sum(col).cast(MONEY_SUM)


def money_sum_or_zero(col: str) -> Column:
    """Exact decimal(22,4) sum, 0 when every value is NULL."""
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY_SUM)


def margin_pct_rounded(profit: Column, sales: Column) -> Column:
    """100 * profit / sales rounded to 2 decimals half away from zero, in
    decimal arithmetic; NULL when sales is 0."""
    return F.round(F.try_divide(profit * F.lit(100), sales), 2).cast("decimal(10,2)")


def _category_totals(fact: DataFrame, products: DataFrame, with_orders: bool, with_rows: bool) -> DataFrame:
    lines = join_products(fact, products)
    aggs = []
    if with_rows:
        aggs.append(F.count("row_id").alias("total_rows"))
    aggs += [money_sum("sales").alias("total_sales"), money_sum("profit").alias("total_profit")]
    if with_orders:
        aggs.append(F.count_distinct("order_id").alias("total_orders"))
    return lines.groupBy("category").agg(*aggs)


def category_report(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Sales, profit, rounded margin percent and distinct orders per
    category, largest sales first (ties by category)."""
    totals = _category_totals(fact, products, with_orders=True, with_rows=False)
    return totals.select(
        "category",
        "total_sales",
        "total_profit",
        margin_pct_rounded(F.col("total_profit"), F.col("total_sales")).alias("profit_margin_pct"),
        "total_orders",
    ).orderBy(F.col("total_sales").desc_nulls_last(), F.col("category").asc_nulls_first())


def category_verification(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Post-load check: fact lines, sales, profit and rounded margin percent
    per category, largest sales first."""
    totals = _category_totals(fact, products, with_orders=False, with_rows=True)
    return totals.select(
        "category",
        "total_rows",
        "total_sales",
        "total_profit",
        margin_pct_rounded(F.col("total_profit"), F.col("total_sales")).alias("profit_margin_pct"),
    ).orderBy(F.col("total_sales").desc_nulls_last(), F.col("category").asc_nulls_first())


def _sums_by(df: DataFrame, key: str) -> DataFrame:
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(money_sum_or_zero("sales").alias("sales"), money_sum_or_zero("profit").alias("profit"))
    )


def category_summary(df: DataFrame) -> DataFrame:
    """Sales, profit and unrounded margin percent per category, by name."""
    sums = _sums_by(df, "category")
    return sums.select(
        "category", "sales", "profit", (divide_or_null(F.col("profit"), F.col("sales")) * 100).alias("profit_margin_pct")
    ).orderBy("category")


def melt_metrics(summary: DataFrame, ids: Sequence[str] = ("category",),
                 values: dict[str, str] | None = None) -> DataFrame:
    """Wide to long: one row per id and metric ('Sales', 'Profit')."""
    values = values or {"sales": "Sales", "profit": "Profit"}
    wide = summary.select(*ids, *[F.col(c).alias(label) for c, label in values.items()])
    return wide.unpivot(list(ids), list(values.values()), "metric", "amount")


def subcategory_summary(df: DataFrame) -> DataFrame:
    """Sales and profit per sub-category, largest sales first."""
    return _sums_by(df, "sub_category").orderBy(F.col("sales").desc(), F.col("sub_category"))


def state_summary(df: DataFrame) -> DataFrame:
    """Sales and profit per ship-to state."""
    return _sums_by(df, "state")


def _ranked(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` with their rank 1..n. The limit is
    planned as a per-task top-n merged once, so only n rows reach the
    single-partition rank window."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_products(df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` product names with the highest sales (ties by name); ids
    sharing a name merge."""
    sums = _sums_by(df, "product_name")
    return _ranked(sums, [F.col("sales").desc(), F.col("product_name")], n).select(
        "rank", "product_name", "sales", "profit"
    )


def top_states(states: DataFrame, n: int = 10, by: str = "sales") -> DataFrame:
    """The ``n`` states with the highest sales (or profit), ties by state."""
    return _ranked(states, [F.col(by).desc(), F.col("state")], n).select("rank", "state", "sales", "profit")


def bottom_states(states: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` states with the lowest profit, whether or not they lose money."""
    return _ranked(states, [F.col("profit").asc(), F.col("state")], n).select("rank", "state", "sales", "profit")


def discount_impact(df: DataFrame, threshold: float = 0.20) -> DataFrame:
    """Lines, sales, profit, margin and loss share below, at and above a
    discount threshold; always three rows, in one pass."""
    t = F.lit(threshold).cast("decimal(5,2)")
    bands = {"below": F.col("discount") < t, "at": F.col("discount") == t, "above": F.col("discount") > t}
    aggs = []
    for name, cond in bands.items():
        aggs += [
            F.count_if(cond).alias(f"{name}_n"),
            F.coalesce(F.sum(F.when(cond, F.col("sales"))), F.lit(0)).cast(MONEY_SUM).alias(f"{name}_sales"),
            F.coalesce(F.sum(F.when(cond, F.col("profit"))), F.lit(0)).cast(MONEY_SUM).alias(f"{name}_profit"),
            F.count_if(cond & (F.col("profit") < 0)).alias(f"{name}_loss"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("band"),
                F.col(f"{name}_n").cast("bigint").alias("n_lines"),
                F.col(f"{name}_sales").alias("sales"),
                F.col(f"{name}_profit").alias("profit"),
                divide_or_null(F.col(f"{name}_profit"), F.col(f"{name}_sales")).alias("margin"),
                divide_or_null(F.col(f"{name}_loss"), F.col(f"{name}_n")).alias("loss_share"),
            )
            for name in bands
        ]
    )
    return wide.select(F.inline(rows))


def loss_makers(df: DataFrame, by: Sequence[str] = ("sub_category", "state")) -> DataFrame:
    """Groups (one grouping per column of ``by``) whose total profit is
    negative, with sales and average discount, largest loss first."""
    parts = []
    for key in by:
        g = (
            df.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(money_sum("sales").alias("sales"), money_sum("profit").alias("profit"),
                 F.avg(F.col("discount").cast("double")).alias("avg_discount"))
            .where(F.col("profit") < 0)
        )
        parts.append(g.select(F.lit(key).alias("group_type"), F.col(key).alias("group_value"), "sales", "profit",
                              "avg_discount"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("profit", "group_type", "group_value")


def seasonality_share(df: DataFrame, months: Sequence[int] = (11, 12)) -> DataFrame:
    """Per order year: sales in the given months, total sales and their share."""
    in_season = F.month("order_date").isin(list(months))
    totals = df.where(F.col("order_date").isNotNull()).groupBy(F.year("order_date").alias("year")).agg(
        F.coalesce(F.sum(F.when(in_season, F.col("sales"))), F.lit(0)).cast(MONEY_SUM).alias("season_sales"),
        money_sum_or_zero("sales").alias("sales"),
    )
    return totals.withColumn("share", divide_or_null(F.col("season_sales"), F.col("sales")))


def ship_mode_summary(df: DataFrame) -> DataFrame:
    """Per ship mode: distinct orders, their share of all orders, average
    shipping days and average order value.

    One pass: a rollup yields the per-mode rows and the grand total of
    distinct orders together; the share divides by that total through a
    window over the handful of aggregated rows.
    """
    rolled = df.rollup("ship_mode").agg(
        F.grouping("ship_mode").alias("__total"),
        F.count_distinct("order_id").alias("n_orders"),
        F.avg("shipping_days").alias("avg_shipping_days"),
        F.sum("sales").alias("__sales"),
    )
    total = F.max(F.when(F.col("__total") == 1, F.col("n_orders"))).over(Window.partitionBy())
    return rolled.select(
        "ship_mode",
        "n_orders",
        divide_or_null(F.col("n_orders"), total).alias("order_share"),
        F.col("avg_shipping_days").cast("double"),
        divide_or_null(F.col("__sales"), F.col("n_orders")).alias("aov"),
        "__total",
    ).where(F.col("__total") == 0).drop("__total")


def segment_summary(df: DataFrame) -> DataFrame:
    """Per segment: sales, share of all sales, distinct orders and order value."""
    segs = df.groupBy("segment").agg(money_sum_or_zero("sales").alias("sales"),
                                     F.count_distinct("order_id").alias("n_orders"))
    # The share's denominator is a window over the aggregated rows (one per
    # segment), never over lines.
    total = F.sum("sales").over(Window.partitionBy())
    return segs.select(
        "segment",
        "sales",
        divide_or_null(F.col("sales"), total).alias("sales_share"),
        "n_orders",
        divide_or_null(F.col("sales"), F.col("n_orders")).alias("aov"),
    )


def quantity_summary(df: DataFrame, bundle_above: int = 5) -> DataFrame:
    """Median (interpolated) and mean line quantity, and the share of lines
    above the bundle threshold. The median is an exact order statistic
    found with bounded memory."""
    from retail_mart.operators.quantiles import exact_quantiles

    q = F.col("quantity")
    qty = materialize(df.select(q.cast("double").alias("quantity")).where(F.col("quantity").isNotNull()),
                      "quantities")
    median = exact_quantiles(qty, "quantity", [0.5])[0]
    return qty.agg(
        F.lit(median).cast("double").alias("median_qty"),
        F.avg("quantity").alias("mean_qty"),
        divide_or_null(F.count_if(F.col("quantity") > bundle_above), F.count("quantity")).alias("share_above"),
    )


def monthly_trend(df: DataFrame) -> DataFrame:
    """Sales and profit per calendar month, labelled by the month's last day,
    for every month from the first to the last order month; a month without
    lines shows 0. The lines are read once (the monthly sums are
    materialized and give the calendar's bounds)."""
    month = F.trunc("order_date", "month")
    sums = materialize(df.where(F.col("order_date").isNotNull()).groupBy(month.alias("month")).agg(
        F.sum("sales").alias("sales"), F.sum("profit").alias("profit")
    ))
    row = sums.agg(F.min("month"), F.max("month")).first()
    if row[0] is None:
        spine = sums.select("month")
    else:
        seq = F.sequence(F.lit(row[0]), F.lit(row[1]), F.expr("interval 1 month"))
        spine = df.sparkSession.range(1).select(F.explode(seq).alias("month"))
    out = spine.join(sums, on="month", how="left")
    return out.select(
        F.last_day("month").alias("month_end"),
        F.coalesce(F.col("sales"), F.lit(0)).cast(MONEY_SUM).alias("sales"),
        F.coalesce(F.col("profit"), F.lit(0)).cast(MONEY_SUM).alias("profit"),
    ).orderBy("month_end")


def customer_order_history(df: DataFrame) -> DataFrame:
    """Per customer: name and segment, first and last order date, distinct
    orders, lines, sales, profit and average order value (sales per order).
    Lines without a customer id are left out."""
    return (
        df.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max_by("customer_name", "row_id").alias("customer_name"),
            F.max_by("segment", "row_id").alias("segment"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.count_distinct("order_id").alias("n_orders"),
            F.count(F.lit(1)).alias("n_lines"),
            money_sum_or_zero("sales").alias("sales"),
            money_sum_or_zero("profit").alias("profit"),
        )
        .withColumn("aov", divide_or_null(F.col("sales"), F.col("n_orders")))
    )


def group_monthly_trend(df: DataFrame, key: str = "state") -> DataFrame:
    """Sales and profit per group and calendar month over a gap-free month
    calendar spanning the whole input (0 for a month without lines); lines
    with a NULL group value are left out."""
    month = F.trunc("order_date", "month")
    sums = materialize(df.where(F.col("order_date").isNotNull()).groupBy(key, month.alias("month")).agg(
        F.sum("sales").alias("sales"), F.sum("profit").alias("profit")))
    row = sums.agg(F.min("month"), F.max("month")).first()
    sums = sums.where(F.col(key).isNotNull())
    if row[0] is None:
        spine = sums.select(key, "month")
    else:
        seq = F.sequence(F.lit(row[0]), F.lit(row[1]), F.expr("interval 1 month"))
        spine = sums.select(key).distinct().select(key, F.explode(seq).alias("month"))
    out = spine.join(sums, on=[key, "month"], how="left")
    return out.select(
        key,
        F.last_day("month").alias("month_end"),
        F.coalesce(F.col("sales"), F.lit(0)).cast(MONEY_SUM).alias("sales"),
        F.coalesce(F.col("profit"), F.lit(0)).cast(MONEY_SUM).alias("profit"),
    )
