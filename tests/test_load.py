"""The load job: validation, publishing, reruns and interrupted runs."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from retail_mart.plans import etl
from retail_mart.schema import STAGING_SCHEMA


def _lines(spark, rows):
    names = [f.name for f in STAGING_SCHEMA.fields]
    base = {"order_id": "O1", "year": 2022, "order_date": dt.date(2022, 1, 5), "ship_date": dt.date(2022, 1, 7),
            "ship_mode": "Standard", "customer_id": "C1", "customer_name": "Ann", "segment": "Consumer",
            "country": "T", "city": "C", "state": "S", "postal_code": 1000, "region": "West", "product_id": "P1",
            "category": "Office", "sub_category": "Desks", "product_name": "Desk", "sales": Decimal("10"),
            "quantity": 1, "discount": Decimal("0"), "profit": Decimal("2")}
    return spark.createDataFrame([tuple({**base, **r}[n] for n in names) for r in rows], STAGING_SCHEMA)


def test_rerun_gives_same_tables_and_keeps_dimension_keys(spark, tmp_path):
    lines = _lines(spark, [{"row_id": 1}, {"row_id": 2, "product_id": "P2", "sales": Decimal("5")}])
    old_customers = spark.createDataFrame([("C9", "Old", "Business")],
                                          "customer_id string, customer_name string, segment string")
    out = str(tmp_path / "star")
    run1, star1 = etl.load_star_schema(spark, lines, {"customers": old_customers}, out)
    run2, star2 = etl.load_star_schema(spark, lines, {"customers": star1.customers}, out)
    assert run1 != run2
    assert sorted(star1.fact.collect()) == sorted(star2.fact.collect())
    assert sorted(r["customer_id"] for r in star2.customers.collect()) == ["C1", "C9"]
    years = [d for d in os.listdir(os.path.join(run2, "fact_sales")) if d.startswith("order_year=")]
    assert years == ["order_year=2022"]


def test_interrupted_run_is_never_read(spark, tmp_path):
    lines = _lines(spark, [{"row_id": 1}])
    root = str(tmp_path / "published")
    run, _ = etl.load_star_schema(spark, lines, None, root)
    os.makedirs(os.path.join(root, "run-stopped", "fact_sales"))
    assert etl.latest_complete_run(spark, root) == run


def test_key_violation_refuses_the_load(spark, tmp_path):
    lines = _lines(spark, [{"row_id": 1}, {"row_id": 1, "order_id": "O2"}])
    with pytest.raises(etl.LoadRefusedError, match="pk_row_id"):
        etl.load_star_schema(spark, lines, None, str(tmp_path / "star"))
    assert not os.path.exists(str(tmp_path / "star"))


def test_rule_breakers_go_to_quarantine(spark, tmp_path):
    lines = _lines(spark, [{"row_id": 1}, {"row_id": 2, "product_id": "P2", "quantity": 0},
                           {"row_id": 3, "product_id": "P3", "ship_date": None}])
    run, star = etl.load_star_schema(spark, lines, None, str(tmp_path / "star"))
    assert [r["row_id"] for r in star.fact.collect()] == [1]
    quarantine = {r["row_id"]: r["rules"] for r in spark.read.parquet(os.path.join(run, "quarantine")).collect()}
    assert quarantine == {2: ["range_quantity"], 3: ["not_null_ship_date"]}


def test_fact_files_are_sorted_by_order_date(spark, tmp_path, tables):
    import glob

    import pyarrow.parquet as pq

    from retail_mart.sources.tables import read_dimensions, read_order_lines

    folder = os.path.join(tables, "sf0.001")
    run, _ = etl.load_star_schema(spark, read_order_lines(spark, folder), read_dimensions(spark, folder),
                                  str(tmp_path / "star"))
    files = glob.glob(os.path.join(run, "fact_sales", "order_year=*", "*.parquet"))
    assert files
    for f in files:
        year = int(f.split("order_year=")[1].split(os.sep)[0])
        dates = pq.read_table(f, columns=["order_date"]).column("order_date").to_pylist()
        assert dates == sorted(dates) and all(d.year == year for d in dates)


def test_frame_lines_are_already_together_by_customer(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        frame = etl.analysis_frame(etl.build_star(_lines(spark, [{"row_id": 1}, {"row_id": 2, "sales": Decimal("5")}])).star)
        shuffles = [df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
                    for df in (frame.select("customer_id", "sales"), frame.groupBy("customer_id").sum("sales"))]
        assert shuffles[0] == shuffles[1]
        assert [tuple(r) for r in frame.groupBy("customer_id").sum("sales").collect()] == [("C1", Decimal("15.0000"))]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
