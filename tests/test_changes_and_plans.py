"""Month totals, customer history, channels, bundles, discount caps and
forecasts on small lines made up for the test, with values worked out by hand."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retail_mart.operators import  planning
from retail_mart.plans import jobs

D = dt.date
FACT = "row_id long, order_date date, sales decimal(12,4), profit decimal(12,4)"


def fact(spark, rows):
    return spark.createDataFrame([(i, day, Decimal(s), Decimal(p)) for i, day, s, p in rows], FACT)


def test_bundles(spark):
    baskets = [["A", "B"]] * 6 + [["A"]] * 14 + [["B", "B"]] * 4 + [["C", None]] * 76
    lines = spark.createDataFrame([(f"O{i}", p) for i, basket in enumerate(baskets) for p in basket], "order_id string, product_id string")
    got = planning.products_bought_together(lines).collect()
    assert [(r.products, r.n_orders, round(r.lift, 9)) for r in got] == [(["A", "B"], 6, 3.0)]
    assert planning.products_bought_together(lines, 7).collect() == [] == planning.products_bought_together(lines.limit(0)).collect()


def test_larger_sets_bought_together(spark):
    orders = {1: "ABC", 2: "ABC", 3: "ABCD", 4: "AB", 5: "DA", 6: "D"}
    lines = spark.createDataFrame([(str(o), p) for o, ps in orders.items() for p in ps + ps[0]], "order_id string, product_id string")
    got = {"".join(r.products): r.n_orders for r in planning.products_bought_together(lines, 2).collect()}
    assert got == {"AB": 4, "AC": 3, "AD": 2, "BC": 3, "ABC": 3}
    # Three orders can't hold anything five times.
    assert planning.products_bought_together(lines.where("order_id < 4"), 5).collect() == []


def test_discount_cap(spark):
    rows = [("N", "Desks", "50", "0.50", "-10"), ("N", "Desks", "10", "0.20", "1"), ("N", "Desks", "0", "1", "-3"), (None, None, "7", None, None)]
    df = spark.createDataFrame([(s, c, Decimal(a), d and Decimal(d), p and Decimal(p)) for s, c, a, d, p in rows],
                               "state string, sub_category string, sales decimal(12,4), discount decimal(5,2), profit decimal(12,4)")
    got = {r.state: tuple(r)[2:] for r in planning.discount_cap_savings(df).collect()}
    assert got["N"] == (60, -12, pytest.approx(90), pytest.approx(18), 1) and got[None] == (7, 0, 7.0, 0.0, 0)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_forecast_beats_last_year(spark, tables, scale):
    frame = jobs.frame(spark, os.path.join(tables, scale))
    rows = planning.sales_forecast(frame).collect()
    names = {r.sub_category for r in frame.select("sub_category").distinct().collect()} - {None}
    assert len(rows) == len({(r.sub_category, r.month_end) for r in rows}) == 24 * len(names) and min(r.forecast for r in rows) >= 0
    tested = [r for r in rows if r.actual is not None]
    assert len(tested) == 12 * len(names)
    assert sum(abs(r.forecast - float(r.actual)) for r in tested) < sum(abs(float(r.last_year - r.actual)) for r in tested)
    sums = {(r.sub_category, r.m): r.s for r in frame.groupBy("sub_category", F.last_day("order_date").alias("m")).agg(F.sum("sales").alias("s")).collect()}
    assert all(r.actual == sums.get((r.sub_category, r.month_end), 0) for r in tested)


def test_forecast_ignores_the_year_it_is_tested_on(spark):
    rows = [("Desks", D(2021 + y, m, 1), Decimal(100 * m)) for y in range(3) for m in range(1, 13)]
    frame = lambda extra: spark.createDataFrame(rows + extra, "sub_category string, order_date date, sales decimal(12,4)")
    plain = {r.month_end: r for r in planning.sales_forecast(frame([])).collect()}
    assert all(r.forecast == pytest.approx(100 * r.month_end.month) for r in plain.values())
    changed = {r.month_end: r for r in planning.sales_forecast(frame([("Desks", D(2023, 6, 2), Decimal(9999)), ("New", D(2023, 12, 2), Decimal(5))])).collect() if r.sub_category == "Desks"}
    assert all(changed[m].forecast == plain[m].forecast for m in plain if m.year == 2023)
    assert planning.sales_forecast(frame([]).limit(0)).collect() == []
