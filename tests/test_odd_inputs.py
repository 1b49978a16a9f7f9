"""Inputs that are easily misread, with expected values written by hand. All
lines, files and numbers are made up for the test."""

import os
import time
from decimal import Decimal

import numpy as np
import pytest

from retail_mart.operators.quantiles import exact_quantiles
from retail_mart.operators.stats import correlation_matrix
from retail_mart.sources.excel import typed_sheet_rows
from retail_mart.streaming import exports

FIELDS = ["1", "O1", "2022", "1/5/2022", "2022-01-07", "Standard", "C1", "Ann", "Consumer", "T", "C", "S", "1000", "West", "P1", "Office", "Desks",
          "Desk", "10.5", "1", "0", "2"]


def line(**values):
    names = {"row_id": 0, "product_name": 17, "customer_name": 7}
    fields = list(FIELDS)
    for name, value in values.items():
        fields[names[name]] = value
    return ",".join(fields)


def test_a_late_file_with_an_old_date_arrives_once(spark, tmp_path):
    landing, out, checkpoint = tmp_path / "in put", str(tmp_path / "out"), str(tmp_path / "checkpoint")
    (landing / "a").mkdir(parents=True)
    for name, age in (("a/first.csv", 0), ("a/new store+1.csv", 30)):
        path = landing / name
        path.write_text(f"header\n{line()}\n")
        os.utime(path, (time.time() - age * 86400,) * 2)
        exports.start_export_stream(spark, str(landing), out, checkpoint).awaitTermination()
    assert sorted(r.file_name for r in exports.read_streamed_staging(spark, out).collect()) == ["a/first.csv", "a/new store+1.csv"]


def test_workbook_numbers_with_exponents(spark):
    import io
    import zipfile

    from retail_mart.sources.excel import sheet_rows

    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    relation = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as book:
        book.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{relation}"><sheets><sheet name="Data" r:id="r1"/></sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="r1" Target="s.xml"/></Relationships>')
        book.writestr("xl/s.xml", f'<worksheet xmlns="{main}"><sheetData><row r="1"><c r="A1"><v>1E-4</v></c><c r="B1"><v>2.5E+2</v></c><c r="C1"><v>7.25</v></c></row></sheetData></worksheet>')
    assert list(sheet_rows(data.getvalue(), "Data")) == [(1, ["0.0001", "250", "7.25"])]
    cells = spark.createDataFrame([("b.xlsx", 2, ["Sales", " row id "], ["0.0001", "7"])], "path string, row_num long, header array<string>, cells array<string>")
    assert [(r.sales, r.row_id) for r in typed_sheet_rows(cells).collect()] == [(Decimal("0.0001"), 7)]


def test_correlation_of_columns_constant_where_both_are_known(spark):
    rows = [(0.2, float(i), None) for i in range(7)] + [(0.7, None, 1.0), (0.9, None, 2.0)]
    got = {(r.col_x, r.col_y): r.corr for r in correlation_matrix(spark.createDataFrame(rows, "x double, y double, z double"), ["x", "y", "z"]).collect()}
    assert got["x", "y"] is None and got["y", "z"] is None and got["x", "x"] == 1.0 and got["x", "z"] == pytest.approx(1.0)


@pytest.mark.parametrize("values", [np.arange(100_000) * 0.37 % 1000, np.random.default_rng(1).integers(0, 9, 5000) * 1.5, np.array([4.0])])
def test_quantiles_equal_numpy(spark, values):
    import pandas as pd

    df = spark.createDataFrame(pd.DataFrame({"v": values.astype(float)})).unionAll(spark.createDataFrame([(None,)], "v double"))
    assert exact_quantiles(df, "v", [0, 0.25, 0.5, 0.75, 1]) == pytest.approx(np.quantile(values, [0, 0.25, 0.5, 0.75, 1]).tolist())
