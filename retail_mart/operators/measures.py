"""Dashboard measures.

A measure is an aggregate evaluated under the current slice: it takes the
line-level frame, optional ``filters`` (column -> allowed values) and the
``by`` columns, and always recomputes from lines, because distinct counts
and ratios cannot be added up across slices. Time measures run over a
gap-free calendar: dimension filters apply before the window, so
year-to-date and previous-month values keep their history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_mart.functions import divide_or_zero
from retail_mart.schema import MONEY_SUM
from retail_mart.session import materialize


def _apply_filters(df: DataFrame, filters: Mapping[str, Sequence] | None) -> DataFrame:
    for col, values in (filters or {}).items():
        df = df.where(F.col(col).isin(list(values)))
    return df


def _measure(df: DataFrame, expr: Column, name: str, by: Sequence[str], filters) -> DataFrame:
    df = _apply_filters(df, filters)
    grouped = df.groupBy(*by) if by else df
    return grouped.agg(expr.alias(name))


def total_sales(df: DataFrame, by: Sequence[str] = (), filters=None) -> DataFrame:
    """Sum of sales per ``by`` group (a NULL group value is its own row)."""
    return _measure(df, F.sum("sales").cast(MONEY_SUM), "total_sales", by, filters)


def total_profit(df: DataFrame, by: Sequence[str] = (), filters=None) -> DataFrame:
    """Sum of profit per ``by`` group."""
    return _measure(df, F.sum("profit").cast(MONEY_SUM), "total_profit", by, filters)


def total_orders(df: DataFrame, by: Sequence[str] = (), filters=None) -> DataFrame:
    """Exact number of distinct orders per ``by`` group."""
    return _measure(df, F.count_distinct("order_id"), "total_orders", by, filters)


def profit_margin_ratio(df: DataFrame, by: Sequence[str] = (), filters=None) -> DataFrame:
    """Sum of profit over sum of sales, a fraction; 0 when sales sum to 0."""
    return _measure(df, divide_or_zero(F.sum("profit"), F.sum("sales")), "profit_margin_ratio", by, filters)


def average_order_value(df: DataFrame, by: Sequence[str] = (), filters=None) -> DataFrame:
    """Sales per distinct order (not per line); 0 when there are no orders."""
    return _measure(df, divide_or_zero(F.sum("sales"), F.count_distinct("order_id")), "average_order_value", by,
                    filters)


def kpi_columns() -> list[Column]:
    """The headline measures as aggregate expressions."""
    sales, profit, orders = F.sum("sales"), F.sum("profit"), F.count_distinct("order_id")
    return [
        sales.cast(MONEY_SUM).alias("total_sales"),
        profit.cast(MONEY_SUM).alias("total_profit"),
        orders.alias("total_orders"),
        divide_or_zero(profit, sales).alias("profit_margin_ratio"),
        divide_or_zero(sales, orders).alias("average_order_value"),
    ]


def executive_kpi_cards(df: DataFrame, filters=None) -> DataFrame:
    """One row of headline cards over the (filtered) lines."""
    return _apply_filters(df, filters).agg(*kpi_columns())


def dashboard_slice_measures(df: DataFrame, by: Sequence[str] = ("region", "category", "order_year"),
                             filters=None) -> DataFrame:
    """All headline measures for every slice, each from the slice's own lines."""
    df = _apply_filters(df, filters).withColumn("order_year", F.year("order_date"))
    return df.groupBy(*by).agg(*kpi_columns())


def approx_total_orders(df: DataFrame, by: Sequence[str] = ("region", "order_year"), rsd: float = 0.01,
                        exact_below: int = 1000) -> DataFrame:
    """Distinct orders per group, estimated with HyperLogLog++ (``rsd``
    relative standard deviation) for big groups and counted exactly for
    groups whose estimate is under ``exact_below``.

    The exact pass reads only the lines of the small groups (a semi-join on
    their keys), so its cost is bounded by the small groups' size.
    """
    df = df.withColumn("order_year", F.year("order_date"))
    est = df.groupBy(*by).agg(F.approx_count_distinct("order_id", rsd).alias("approx"))
    small = est.where(F.col("approx") < exact_below).select(*by)
    cond = [df[c].eqNullSafe(small[c]) for c in by]
    exact = df.join(small, cond, "left_semi").groupBy(*by).agg(F.count_distinct("order_id").alias("exact"))
    cond = [est[c].eqNullSafe(exact[c]) for c in by]
    joined = est.join(exact, cond, "left")
    return joined.select(*[est[c] for c in by], F.coalesce(exact["exact"], est["approx"]).cast("bigint").alias(
        "approx_orders"))


# ---------------------------------------------------------------- calendar


def _calendar(groups: DataFrame, lo: dt.date, hi: dt.date, step: str, name: str) -> DataFrame:
    """Each group row repeated for every period from ``lo`` to ``hi``."""
    seq = F.sequence(F.lit(lo), F.lit(hi), F.expr(f"interval 1 {step}"))
    return groups.select("*", F.explode(seq).alias(name))


def _bounds(table: DataFrame, col: str) -> tuple[dt.date, dt.date] | None:
    row = table.agg(F.min(col), F.max(col)).first()
    return None if row[0] is None else (row[0], row[1])


def monthly_sales(df: DataFrame, by: Sequence[str] = (), non_null_groups: bool = True) -> DataFrame:
    """Sales per group and calendar month over a gap-free month calendar
    from the earliest to the latest order month of the whole input.

    Returns ``by`` columns, ``month`` (first day), ``month_end`` (last day)
    and ``sales`` (NULL for a month without lines). The lines are read
    once: the monthly sums are materialized, and the calendar's bounds and
    the result both come from them.
    """
    by = list(by)
    month = F.trunc("order_date", "month")
    sums = materialize(
        df.where(F.col("order_date").isNotNull())
        .groupBy(*by, month.alias("month"))
        .agg(F.sum("sales").cast(MONEY_SUM).alias("sales"))
    )
    bounds = _bounds(sums, "month")
    if non_null_groups:
        for c in by:
            sums = sums.where(F.col(c).isNotNull())
    if bounds is None:
        return sums.select(*by, "month", F.last_day("month").alias("month_end"), "sales")
    groups = sums.select(*by).distinct() if by else sums.sparkSession.range(1).select()
    spine = _calendar(groups, bounds[0], bounds[1], "month", "month")
    out = spine.join(sums, on=[*by, "month"], how="left")
    return out.select(*by, "month", F.last_day("month").alias("month_end"), "sales")


def with_month_measures(monthly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add year-to-date sales, previous-month sales and month-over-month
    growth to a gap-free ``monthly_sales`` table.

    Windows are partitioned by the groups (and year for YTD) over the
    aggregated calendar, never over lines. Because the calendar has no gaps,
    the previous row is the previous calendar month.
    """
    by = list(by)
    order = Window.partitionBy(*by).orderBy("month")
    ytd = Window.partitionBy(*by, F.year("month")).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    prev = F.lag("sales", 1).over(order)
    return monthly.select(
        "*",
        F.sum(F.coalesce(F.col("sales"), F.lit(0))).over(ytd).cast(MONEY_SUM).alias("sales_ytd"),
        prev.cast(MONEY_SUM).alias("sales_previous_month"),
    ).withColumn(
        "sales_growth_mom",
        divide_or_zero(F.coalesce(F.col("sales"), F.lit(0)) - F.col("sales_previous_month"),
                       F.col("sales_previous_month")),
    )


def sales_ytd(df: DataFrame, by: Sequence[str] = (), grain: str = "day", filters=None) -> DataFrame:
    """Year-to-date sales for every period (day or month) from the earliest
    to the latest order date, restarting each 1 January."""
    by = list(by)
    df = _apply_filters(df, filters)
    if grain == "month":
        return with_month_measures(monthly_sales(df, by), by).select(*by, "month_end", "sales_ytd")
    daily = materialize(
        df.where(F.col("order_date").isNotNull()).groupBy(*by, "order_date").agg(F.sum("sales").alias("sales"))
    )
    bounds = _bounds(daily, "order_date")
    if bounds is None:
        return daily.select(*by, "order_date", F.col("sales").cast(MONEY_SUM).alias("sales_ytd"))
    groups = daily.select(*by).distinct() if by else daily.sparkSession.range(1).select()
    spine = _calendar(groups, bounds[0], bounds[1], "day", "order_date")
    full = spine.join(daily, on=[*by, "order_date"], how="left")
    w = Window.partitionBy(*by, F.year("order_date")).orderBy("order_date").rowsBetween(Window.unboundedPreceding, 0)
    return full.select(*by, "order_date", F.sum(F.coalesce("sales", F.lit(0))).over(w).cast(MONEY_SUM).alias(
        "sales_ytd"))


def sales_previous_month(df: DataFrame, by: Sequence[str] = (), filters=None) -> DataFrame:
    """Sales of the preceding calendar month per group and month; NULL when
    that month had no lines or lies before the first month."""
    by = list(by)
    monthly = monthly_sales(_apply_filters(df, filters), by)
    return with_month_measures(monthly, by).select(*by, "month_end", "sales_previous_month")


def sales_growth_mom(df: DataFrame, by: Sequence[str] = (), filters=None) -> DataFrame:
    """(sales - previous month) / previous month per calendar month; 0 when
    the previous month is empty or 0, -1 for an empty month after sales."""
    by = list(by)
    monthly = monthly_sales(_apply_filters(df, filters), by)
    return with_month_measures(monthly, by).select(*by, "month_end", "sales", "sales_previous_month",
                                                   "sales_growth_mom")


def monthly_kpi_dashboard(df: DataFrame, by: Sequence[str] = ("category",), filters=None) -> DataFrame:
    """Monthly sales per group with YTD, previous month and MoM growth over
    a gap-free month calendar spanning the whole input."""
    by = list(by)
    df = _apply_filters(df, filters)
    monthly = monthly_sales(df, by)
    return with_month_measures(monthly, by).select(*by, "month_end", "sales", "sales_ytd", "sales_previous_month",
                                                   "sales_growth_mom")
