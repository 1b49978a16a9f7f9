"""Findings drawn from the whole analysis frame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_mart.functions import divide_or_null
from retail_mart.operators.reports import quantity_summary, segment_summary, ship_mode_summary
from retail_mart.operators.stats import correlation_matrix
from retail_mart.session import materialize


def _first(groups: DataFrame, name: str, order: Column, value: Column) -> DataFrame:
    """One row: the named group that comes first by ``order`` (ties by name)
    and its ``value``; NULLs when there is no such group."""
    best = F.min(F.struct(order.alias("order"), F.col(name).alias("subject"), value.cast("double").alias("value")))
    named = groups.where(F.col(name).isNotNull() & order.isNotNull())
    return named.agg(best.alias("best")).select("best.subject", "best.value")


def executive_insights(df: DataFrame) -> DataFrame:
    """Ten headline findings, each with its subject and figure.

    1 correlation of discount and profit; 2 category with the lowest margin;
    3 category with the highest profit; 4 sub-category with the lowest profit;
    5 share of sales ordered in November and December; 6 state with the highest
    sales; 7 state with the lowest profit; 8 ship mode with the most distinct
    orders and its share of them; 9 segment with the highest sales and its
    share; 10 median quantity of a line. Always ten rows.

    The lines are added up once into cells of all groupings; the rankings read
    only those.
    """
    lines = materialize(df.select("order_id", "order_date", "ship_mode", "category", "sub_category", "state", "segment",
                                  "sales", "quantity", "discount", "profit", "shipping_days"), "insight_lines")
    cells = materialize(
        lines.groupBy("category", "sub_category", "state", "segment",
                      F.month("order_date").isin(11, 12).alias("year_end")).agg(
            F.sum("sales").alias("sales"), F.sum("profit").alias("profit")), "insight_cells")

    def totals(key: str) -> DataFrame:
        return cells.groupBy(key).agg(F.sum("sales").alias("sales"), F.sum("profit").alias("profit"))

    sales, profit = F.col("sales"), F.col("profit")
    margin = divide_or_null(profit, sales)
    no_subject = F.lit(None).cast("string").alias("subject")
    linked = correlation_matrix(lines, ["discount", "profit"]).where("col_x = 'discount' and col_y = 'profit'")
    year_end = cells.agg(divide_or_null(F.sum(F.when(F.col("year_end"), sales).otherwise(0)), F.sum("sales")).alias("value"))
    findings = [
        linked.select(no_subject, F.col("corr").alias("value")),
        _first(totals("category"), "category", margin, margin),
        _first(totals("category"), "category", -profit, profit),
        _first(totals("sub_category"), "sub_category", profit, profit),
        year_end.select(no_subject, "value"),
        _first(totals("state"), "state", -sales, sales),
        _first(totals("state"), "state", profit, profit),
        _first(ship_mode_summary(lines), "ship_mode", -F.col("n_orders"), F.col("order_share")),
        _first(segment_summary(lines), "segment", -sales, F.col("sales_share")),
        quantity_summary(lines).select(no_subject, F.col("median_qty").alias("value")),
    ]
    out = None
    for number, finding in enumerate(findings, 1):
        row = finding.select(F.lit(number).alias("insight"), "subject", "value")
        out = row if out is None else out.unionByName(row)
    return out


def ship_mode_retention(df: DataFrame) -> DataFrame:
    """Per ship mode of a customer's first order: customers, how many returned
    on a later day with another order, their share, and the mean sales of the
    first orders.

    The first order is that of the line with the earliest date (ties: lowest
    row id). Lines are added up per customer and order first, so a customer
    with very many lines is small before its orders meet.
    """
    orders = materialize(df.groupBy("customer_id", "order_id").agg(
        F.min(F.struct("order_date", "row_id", "ship_mode")).alias("line"),
        F.max("order_date").alias("last_date"), F.sum("sales").alias("sales")), "customer_orders")
    firsts = orders.groupBy("customer_id").agg(F.min(F.struct("line", "order_id", "sales")).alias("first"))
    returned = (F.col("order_id") != F.col("first.order_id")) & (F.col("last_date") > F.col("first.line.order_date"))
    customers = orders.join(firsts, "customer_id").groupBy("customer_id").agg(
        F.bool_or(returned).alias("returned"), F.first("first").alias("first"))
    counted = customers.groupBy(F.col("first.line.ship_mode").alias("ship_mode")).agg(
        F.count(F.lit(1)).alias("n_customers"), F.count_if("returned").alias("n_returned"),
        F.sum("first.sales").alias("sales"))
    return counted.select(
        "ship_mode", "n_customers", "n_returned",
        divide_or_null(F.col("n_returned"), F.col("n_customers")).alias("return_rate"),
        divide_or_null(F.col("sales"), F.col("n_customers")).alias("avg_first_order"))
