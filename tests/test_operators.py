"""Operators on small inputs built here, including the odd cases the
generated tables do not contain."""

import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from retail_mart.functions import divide_or_null, divide_or_zero, parse_decimal, parse_integer, \
    title_case
from retail_mart.operators import clean, measures, reports, stats
from retail_mart.operators import star as star_ops
from retail_mart.schema import STAGING_SCHEMA


def _one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def _staging(spark, rows):
    """Staging rows from partial dicts; other columns NULL."""
    names = [f.name for f in STAGING_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], STAGING_SCHEMA)


# ---------------------------------------------------------------- functions


def test_title_case(spark):
    df = _one_col(spark, [" ART-supplies a/v 3d x_y", "STATIONERY ", " a/v cables", "Electronics", "ELECTRONICS",
                          "élan vital", "Home Goods", "", None, "a\tb"])
    got = [r[0] for r in df.select(title_case(F.col("v"))).collect()]
    assert got == ["Art-Supplies A/V 3d X_Y", "Stationery", "A/V Cables", "Electronics", "Electronics",
                   "Élan Vital", "Home Goods", "", None, "A\tB"]


def test_title_case_is_idempotent(spark):
    df = _one_col(spark, ["mIxEd-CASE wOrds", "o'neil", "x2y z"])
    once = df.select(title_case(F.col("v")).alias("v"))
    twice = once.select(title_case(F.col("v")).alias("v"))
    assert once.collect() == twice.collect()


def test_trim_only_spaces(spark):
    df = _staging(spark, [{"row_id": 1, "customer_name": " \ta\t ", "order_id": " O1 ", "city": "  x y  "}])
    r = clean.trim_text(df).first()
    assert r["customer_name"] == "\ta\t" and r["order_id"] == " O1 " and r["city"] == "x y"


def test_parse_numbers(spark):
    df = _one_col(spark, ["10024.0", "10024", "10024.6", "-3", "1e5", " 7", "abc", None])
    whole = [r[0] for r in df.select(parse_integer(F.col("v"), whole_only=True)).collect()]
    lenient = [r[0] for r in df.select(parse_integer(F.col("v"))).collect()]
    assert whole == [10024, 10024, None, -3, None, None, None, None]
    assert lenient == [10024, 10024, 10025, -3, None, None, None, None]
    money = _one_col(spark, ["1.23455", "-1.23455", "100000000", "99999999.99994", ".5"])
    got = [r[0] for r in money.select(parse_decimal(F.col("v"), 12, 4)).collect()]
    assert got == [Decimal("1.2346"), Decimal("-1.2346"), None, Decimal("99999999.9999"), Decimal("0.5000")]


def test_divisions(spark):
    df = spark.createDataFrame([(Decimal("-5"), Decimal("0")), (Decimal("1"), Decimal("4")), (None, Decimal("2"))],
                               "a decimal(12,4), b decimal(12,4)")
    got = df.select(divide_or_null(F.col("a"), F.col("b")), divide_or_zero(F.col("a"), F.col("b"))).collect()
    assert [tuple(r) for r in got] == [(None, 0.0), (0.25, 0.25), (None, 0.0)]


# ---------------------------------------------------------------- csv


# --------------------------------------------------------- de-duplication


def _dup_rows(spark):
    rows = [(1, "a"), (2, "a"), (3, None), (4, None), (5, "b"), (5, "b"), (6, "b")]
    return _staging(spark, [{"row_id": i, "order_id": k, "customer_id": "C", "product_id": "P",
                             "sales": Decimal("1")} for i, k in rows])


def test_dedup_keep_lowest(spark):
    ids = sorted(r["row_id"] for r in clean.dedup_keep_lowest(_dup_rows(spark)).collect())
    assert ids == [1, 3, 4, 5, 5]


def test_count_and_drop_duplicates(spark):
    df = _dup_rows(spark)
    assert clean.count_duplicates(df).first()["duplicate_count"] == 4
    assert sorted(r["row_id"] for r in clean.drop_duplicates_first(df).collect()) == [1, 3, 5]


def test_latest_per_key_ignores_dates(spark):
    df = _staging(spark, [{"row_id": 1, "product_id": "P", "product_name": "Old", "order_date": dt.date(2024, 1, 1)},
                          {"row_id": 9, "product_id": "P", "product_name": "New", "order_date": dt.date(2019, 1, 1)}])
    assert clean.latest_per_key(df, "product_id").first()["product_name"] == "New"


def test_clean_staging_is_idempotent(spark, tables):
    import os

    from retail_mart.sources.tables import read_order_lines

    once = clean.clean_staging(read_order_lines(spark, os.path.join(tables, "odd")))
    twice = clean.clean_staging(once)
    assert sorted(once.collect()) == sorted(twice.collect())


# --------------------------------------------------------------- star


def test_upsert(spark):
    target = spark.createDataFrame([("a", "1"), ("b", "1")], "k string, v string")
    source = spark.createDataFrame([("b", "2"), ("c", "2")], "k string, v string")
    got = sorted(tuple(r) for r in star_ops.upsert(target, source, "k").collect())
    assert got == [("a", "1"), ("b", "2"), ("c", "2")]
    again = sorted(tuple(r) for r in star_ops.upsert(star_ops.upsert(target, source, "k"), source, "k").collect())
    assert again == got


def test_upsert_refuses_conflicts(spark):
    source = spark.createDataFrame([("b", "2"), ("b", "3")], "k string, v string")
    with pytest.raises(star_ops.UpsertConflictError, match="b"):
        star_ops.upsert(None, source, "k")


def test_locations_merge_missing_postal_codes(spark):
    lines = clean.fill_postal_code(_staging(spark, [
        {"row_id": 1, "postal_code": None, "city": "A", "state": "S", "country": "C", "region": "R"},
        {"row_id": 2, "postal_code": None, "city": "B", "state": "S", "country": "C", "region": "R"}]))
    dim = star_ops.build_dim_locations(lines).collect()
    assert [(r["postal_code"], r["city"]) for r in dim] == [(99999, "B")]


def test_fact_rules_and_quarantine(spark):
    lines = _staging(spark, [
        {"row_id": 1, "order_id": "O", "order_date": dt.date(2020, 1, 1), "ship_date": dt.date(2020, 1, 2),
         "ship_mode": "S", "sales": Decimal("-1"), "quantity": 0, "discount": Decimal("1.01"), "profit": Decimal("1")},
        {"row_id": 2, "order_id": "O", "order_date": dt.date(2020, 1, 1), "ship_date": dt.date(2020, 1, 2),
         "ship_mode": "S", "sales": Decimal("0"), "quantity": 1, "discount": Decimal("1.00"), "profit": Decimal("-5")},
    ])
    fact, quarantine = star_ops.split_fact_rules(lines)
    assert [r["row_id"] for r in fact.collect()] == [2]
    assert quarantine.first()["rules"] == ["range_discount", "range_quantity", "range_sales"]


def test_slice_keeps_unfiltered_dimensions(spark):
    fact = _staging(spark, [{"row_id": 1, "product_id": "P1", "postal_code": None},
                            {"row_id": 2, "product_id": "P2", "postal_code": 1}]).select(*star_ops.FACT_COLUMNS)
    products = spark.createDataFrame([("P1", "n", "Electronics", "s"), ("P2", "n", "Other", "s")],
                                     "product_id string, product_name string, category string, sub_category string")
    empty = spark.createDataFrame([], "customer_id string, customer_name string, segment string")
    locations = spark.createDataFrame([], "postal_code int, city string, state string, country string, region string")
    star = star_ops.Star(fact, empty, locations, products)
    got = star_ops.slice_fact(star, {"products": {"category": ["Electronics"]}})
    assert [r["row_id"] for r in got.collect()] == [1]
    assert star_ops.slice_fact(star, {}).count() == 2


# ------------------------------------------------------------- reports


def _frame(spark, rows):
    base = {"order_id": "O", "category": "C", "region": "R", "segment": "S", "state": "X", "sub_category": "Y",
            "product_name": "N", "discount": Decimal("0"), "profit": Decimal("0"), "quantity": 1}
    full = [{**base, **r} for r in rows]
    cols = ["row_id", "order_id", "order_date", "category", "region", "segment", "state", "sub_category",
            "product_name", "sales", "profit", "discount", "quantity"]
    schema = ("row_id bigint, order_id string, order_date date, category string, region string, segment string, "
              "state string, sub_category string, product_name string, sales decimal(12,4), profit decimal(12,4), "
              "discount decimal(5,2), quantity int")
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in full], schema)


def test_month_measures_across_gap_and_year(spark):
    df = _frame(spark, [{"row_id": 1, "order_date": dt.date(2023, 12, 5), "sales": Decimal("100")},
                        {"row_id": 2, "order_date": dt.date(2024, 1, 5), "sales": Decimal("150")},
                        {"row_id": 3, "order_date": dt.date(2024, 3, 5), "sales": Decimal("50")}])
    got = measures.monthly_kpi_dashboard(df, by=[]).orderBy("month_end").collect()
    assert [r["month_end"] for r in got] == [dt.date(2023, 12, 31), dt.date(2024, 1, 31), dt.date(2024, 2, 29),
                                             dt.date(2024, 3, 31)]
    assert [r["sales_ytd"] for r in got] == [100, 150, 150, 200]
    assert [r["sales_previous_month"] for r in got] == [None, 100, 150, None]
    assert [r["sales_growth_mom"] for r in got] == [0.0, 0.5, -1.0, 0.0]
    trend = reports.monthly_trend(df).collect()
    assert [r["sales"] for r in trend] == [100, 150, 0, 50]


def test_order_value_counts_orders(spark):
    df = _frame(spark, [{"row_id": 1, "order_id": "A", "sales": Decimal("10")},
                        {"row_id": 2, "order_id": "A", "sales": Decimal("30")}])
    assert measures.average_order_value(df).first()[0] == 40.0
    assert measures.total_orders(df).first()[0] == 1


def test_top_and_bottom(spark):
    df = _frame(spark, [{"row_id": 1, "product_name": "B", "sales": Decimal("5")},
                        {"row_id": 2, "product_name": "A", "sales": Decimal("5")},
                        {"row_id": 3, "product_name": "A", "sales": Decimal("1")},
                        {"row_id": 4, "product_name": None, "sales": Decimal("99")}])
    got = [(r["rank"], r["product_name"]) for r in reports.top_products(df, 10).collect()]
    assert got == [(1, "A"), (2, "B")]
    states = spark.createDataFrame([(f"S{i}", Decimal(i), Decimal(i)) for i in range(6)],
                                   "state string, sales decimal(22,4), profit decimal(22,4)")
    assert reports.bottom_states(states, 5).count() == 5


def test_discount_bands_always_three(spark):
    df = _frame(spark, [{"row_id": 1, "discount": Decimal("0.20"), "sales": Decimal("10"), "profit": Decimal("-1")}])
    got = {r["band"]: r for r in reports.discount_impact(df).collect()}
    assert set(got) == {"below", "at", "above"}
    assert got["at"]["n_lines"] == 1 and got["at"]["loss_share"] == 1.0 and got["below"]["loss_share"] is None


# ----------------------------------------------------------- statistics


def test_correlation_pairs_and_constants(spark):
    df = spark.createDataFrame([(1.0, 1.0, 5.0), (2.0, 3.0, 5.0), (None, 100.0, 5.0), (4.0, 4.0, 5.0)],
                               "x double, y double, c double")
    got = {(r["col_x"], r["col_y"]): r["corr"] for r in stats.correlation_matrix(df, ["x", "y", "c"]).collect()}
    assert got[("x", "y")] == pytest.approx(0.9285714, abs=1e-6) and got[("y", "x")] == got[("x", "y")]
    assert got[("x", "x")] == 1.0 and got[("c", "c")] is None and got[("x", "c")] is None


def test_boxplot_and_outliers(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([1, 2, 3, 4, 100])], "row_id long, sales double")
    b = stats.boxplot_stats(df, ["sales"]).first()
    assert (b["q1"], b["median"], b["q3"], b["whisker_lo"], b["whisker_hi"], b["n_outliers"]) == (2, 3, 4, 1, 4, 1)
    out = stats.outlier_rows(df, "sales").collect()
    assert [(r["row_id"], r["side"]) for r in out] == [(4, "high")]


def test_histogram_counts(spark):
    df = spark.createDataFrame([(0.0, 1.0), (5.0, 1.0), (10.0, 1.0)], "sales double, profit double")
    got = {(r["column_name"], r["bin"]): r["n"] for r in stats.histogram(df, ["sales", "profit"], bins=2).collect()}
    assert got == {("sales", 0): 1, ("sales", 1): 2, ("profit", 0): 0, ("profit", 1): 3}


def test_histogram_matches_numpy(spark):
    rng = np.random.default_rng(7)
    values = np.round(rng.lognormal(3, 1, 2000), 4)
    df = spark.createDataFrame([(float(v),) for v in values], "sales double")
    got = [r["n"] for r in stats.histogram(df, ["sales"], bins=50).orderBy("bin").collect()]
    expected, _ = np.histogram(values, bins=50)
    assert got == expected.tolist()


def test_kde_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    values = np.round(rng.normal(50, 10, 500), 2)
    values = np.concatenate([values, values[:50]])  # repeated values count each time
    df = spark.createDataFrame([(float(v),) for v in values], "sales double")
    got = stats.kde_density(df, ["sales"], gridsize=200).orderBy("i").collect()
    n, s = len(values), values.std(ddof=1)
    h = s * n ** (-0.2)
    grid = np.linspace(values.min(), values.max(), 200)
    dens = np.exp(-0.5 * ((grid[:, None] - values[None, :]) / h) ** 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    assert len(got) == 200
    np.testing.assert_allclose([r["density"] for r in got], dens, rtol=1e-9)
    np.testing.assert_allclose([r["scaled_count"] for r in got], dens * n * (values.max() - values.min()) / 50,
                               rtol=1e-9)
    constant = spark.createDataFrame([(1.0,), (1.0,)], "sales double")
    assert stats.kde_density(constant, ["sales"]).count() == 0


def test_approx_quartiles_within_rank_error(spark):
    rng = np.random.default_rng(11)
    values = rng.exponential(100, 20000)
    df = spark.createDataFrame([(float(v),) for v in values], "sales double")
    r = stats.approx_boxplot_stats(df, ["sales"]).first()
    ordered = np.sort(values)
    n = len(values)
    for p, q in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
        rank = np.searchsorted(ordered, q)
        assert abs(rank - p * (n - 1)) <= 0.01 * n
    assert r["min"] == ordered[0] and r["max"] == ordered[-1]


def test_sampled_points_are_repeatable(spark):
    points = spark.range(20000).select(F.lit("sales_profit").alias("pair"), F.col("id").alias("row_id"),
                                       F.lit(1.0).alias("x"), F.lit(-1.0).alias("y"), F.lit("C").alias("hue"),
                                       F.lit(True).alias("is_loss"))
    a = stats.sampled_scatter_points(points, 0.01)
    b = stats.sampled_scatter_points(points.repartition(7), 0.01)
    ids_a = sorted(r["row_id"] for r in a.collect())
    assert ids_a == sorted(r["row_id"] for r in b.collect())
    n, f = 20000, 0.01
    assert abs(len(ids_a) - n * f) <= 3 * math.sqrt(n * f * (1 - f)) + 1
    assert stats.sampled_scatter_points(points, 1.0).count() == n


def test_approx_orders_within_five_percent(spark, tables):
    import os

    from retail_mart.plans import jobs

    frame = jobs.frame(spark, os.path.join(tables, "sf0.01"))
    approx = {(r["region"], r["order_year"]): r["approx_orders"] for r in measures.approx_total_orders(frame).collect()}
    exact = {(r["region"], r["order_year"]): r["n"] for r in frame.groupBy(
        "region", F.year("order_date").alias("order_year")).agg(F.count_distinct("order_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        if n < 100:
            assert approx[k] == n
        assert abs(approx[k] - n) <= 0.05 * n


def test_cleaning_groups_lines_only_after_sending_them(spark):
    """No task sorts all the lines that it reads, and copies are still thinned out before."""
    base = {"order_id": "O1", "customer_id": "C1", "product_id": "P1", "sales": Decimal(1)}
    rows = [base | {"row_id": i, "city": city} for i, city in [(7, "a"), (7, "a"), (7, "b"), (9, "a"), (8, "c")]]
    rows += [base | {"row_id": i, "order_id": None} for i in (1, 1, 2)] + [base | {"row_id": 3, "product_id": "P2"}]
    lines = _staging(spark, rows).coalesce(1)
    thinned = sorted((r.row_id, r.city or "") for r in clean.drop_near_copies(lines).collect())
    assert thinned == [(1, ""), (2, ""), (3, ""), (7, "a"), (7, "b")]
    cleaned = clean.clean_staging(lines)
    assert sorted((r.row_id, r.city) for r in cleaned.collect() if r.row_id > 2) == [(3, None), (7, "a")]
    before_sending = cleaned._jdf.queryExecution().sparkPlan().toString().split("Exchange")[1]
    assert "MapInArrow" in before_sending and "Aggregate" not in before_sending and "Sort" not in before_sending
