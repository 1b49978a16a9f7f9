"""Properties that must hold whatever the data: totals reconcile, counts add
up, results do not depend on partitioning, and text rules match a plain
Python statement of them."""

import os
import random

import regex
from pyspark.sql import functions as F

from retail_mart.functions import title_case
from retail_mart.operators import clean, measures, reports, stats
from retail_mart.plans import jobs
from retail_mart.sources.tables import read_order_lines


def _frame(spark, tables):
    return jobs.frame(spark, os.path.join(tables, "sf0.01"))


def test_group_totals_reconcile(spark, tables):
    frame = _frame(spark, tables)
    total = frame.agg(F.sum("sales").alias("s"), F.sum("profit").alias("p")).first()
    cats = reports.category_summary(frame).agg(F.sum("sales"), F.sum("profit")).first()
    months = reports.monthly_trend(frame).agg(F.sum("sales"), F.sum("profit")).first()
    assert (cats[0], cats[1]) == (total["s"], total["p"]) == (months[0], months[1])
    states = reports.state_summary(frame).agg(F.sum("sales")).first()[0]
    assert states == frame.where(F.col("state").isNotNull()).agg(F.sum("sales")).first()[0]


def test_histogram_counts_add_up(spark, tables):
    frame = _frame(spark, tables)
    counts = {r["column_name"]: r["n"] for r in stats.histogram(frame).groupBy("column_name").agg(
        F.sum("n").alias("n")).collect()}
    assert counts == {"sales": frame.where(F.col("sales").isNotNull()).count(),
                      "profit": frame.where(F.col("profit").isNotNull()).count()}


def test_year_to_date_ends_at_year_total(spark, tables):
    frame = _frame(spark, tables)
    ytd = {r["order_date"]: r["sales_ytd"] for r in measures.sales_ytd(frame).where(
        (F.month("order_date") == 12) & (F.dayofmonth("order_date") == 31)).collect()}
    years = {r["y"]: r["s"] for r in frame.groupBy(F.year("order_date").alias("y")).agg(
        F.sum("sales").alias("s")).collect()}
    assert ytd and all(years[d.year] == v for d, v in ytd.items())


def test_cleaning_does_not_depend_on_partitioning(spark, tables):
    raw = read_order_lines(spark, os.path.join(tables, "odd"))
    a = sorted(clean.clean_staging(raw).collect())
    b = sorted(clean.clean_staging(raw.repartition(13, "customer_id")).collect())
    assert a == b


def _title_reference(text):
    if text is None:
        return None
    words = regex.findall(r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+", text.strip(" "))
    return "".join(w[:1].upper() + w[1:].lower() if regex.match(r"[\p{L}\p{N}]", w) else w for w in words)


def test_title_case_matches_the_rule(spark):
    rng = random.Random(5)
    alphabet = "aBcDeFxyZ019 -/_.&'éÉøØßİıǅ\t"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 14))) for _ in range(400)] + [None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(title_case(F.col("t"))).collect()]
    for text, value in zip(texts, got):
        assert value == _title_reference(text), (text, value)
