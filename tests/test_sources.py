"""Readers, writers, the source fallback and the incremental loads, on
small files written by the tests."""

import datetime as dt
import os
import zipfile
from decimal import Decimal

import pytest

from retail_mart import session as sessions
from retail_mart.operators import clean
from retail_mart.schema import FACT_COLUMNS, STAGING_COLUMNS, STAGING_SCHEMA
from retail_mart.sources import excel, sinks, tables
from retail_mart.sources.fallback import NoSourceError, csv_source, database_source, excel_source, load_with_fallback
from retail_mart.streaming import exports as export_stream

HEADER = ("Row ID,Order ID,Year,Order Date,Ship Date,Ship Mode,Customer ID,Customer Name,Segment,Country,City,State,"
          "Postal Code,Region,Product ID,Category,Sub-Category,Product Name,Sales,Quantity,Discount,Profit")


def _line(i, sales="10.5", name="Desk"):
    return (f"{i},O-{i % 3},2022,3/{1 + i % 28}/2022,2022-03-29,Standard,C{i % 4},Jane,Consumer,Testland,City,"
            f"State,5401.0,West,P{i % 5},office supplies,a/v,\"{name}\",{sales},2,0.1,1.25")


def _write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def _xlsx(path, rows):
    """A workbook with a notes sheet and a Data sheet; rows are lists of
    (kind, value) cells, None for a skipped cell."""
    strings = []
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

    def cell(ref, c):
        if c is None:
            return ""
        kind, value = c
        if kind == "s":
            strings.append(value)
            return f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>'
        if kind == "i":
            return f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>'
        if kind == "d":
            return f'<c r="{ref}" s="1"><v>{(value - dt.date(1899, 12, 30)).days}</v></c>'
        return f'<c r="{ref}"><v>{value}</v></c>'

    def col(i):
        s = ""
        i += 1
        while i:
            i, r = divmod(i - 1, 26)
            s = chr(65 + r) + s
        return s

    body = "".join(f'<row r="{n}">' + "".join(cell(f"{col(i)}{n}", c) for i, c in enumerate(row)) + "</row>"
                   for n, row in enumerate(rows, start=1))
    sst = "".join(f"<si><t>{s}</t></si>" for s in strings)
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets><sheet name="Notes" sheetId="1" '
                           f'r:id="rId1"/><sheet name="Data" sheetId="2" r:id="rId2"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                                      f'relationships"><Relationship Id="rId1" Type="{rel}/worksheet" '
                                      f'Target="worksheets/sheet1.xml"/><Relationship Id="rId2" Type="{rel}/worksheet"'
                                      ' Target="worksheets/sheet2.xml"/></Relationships>',
        "xl/styles.xml": f'<styleSheet xmlns="{main}"><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs>'
                         "</styleSheet>",
        "xl/sharedStrings.xml": f'<sst xmlns="{main}">{sst}</sst>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{main}"><sheetData><row r="1"><c r="A1"><v>1</v></c></row>'
                                    "</sheetData></worksheet>",
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{main}"><sheetData>{body}</sheetData></worksheet>',
    }
    with zipfile.ZipFile(path, "w") as zf:
        for name, text in parts.items():
            zf.writestr(name, text)


def test_workbook_reader(spark, tmp_path):
    header = [("s", h) for h in HEADER.split(",")]
    row = [("n", "7"), ("s", "O-1"), ("n", "2022"), ("d", dt.date(2022, 3, 4)), None, ("s", "Standard"),
           ("s", " C1 "), ("i", "Zoë Ångström"), ("s", "Consumer"), ("s", "Testland"), ("s", "City"), ("s", "State"),
           ("n", "5401"), ("s", "West"), ("s", "P1"), ("s", "Office"), ("s", "Desks"), ("i", "Desk"),
           ("n", "12.3456"), ("n", "2"), ("n", "0.2"), ("n", "-1.5")]
    _xlsx(str(tmp_path / "a.xlsx"), [header, row])
    _xlsx(str(tmp_path / "b.xlsx"), [header, row, row])
    got = excel.read_excel_sheet(spark, str(tmp_path)).collect()
    assert len(got) == 3
    r = got[0]
    assert r["order_date"] == dt.date(2022, 3, 4) and r["ship_date"] is None
    assert r["customer_id"] == " C1 " and r["customer_name"] == "Zoë Ångström"
    assert r["sales"] == Decimal("12.3456") and r["discount"] == Decimal("0.20") and r["postal_code"] == 5401


def test_write_staging_replaces_table_and_schema(spark, tmp_path):
    target = str(tmp_path / "staging")
    sinks.write_staging(spark.createDataFrame([(1,)], "x int"), target)
    rows = spark.createDataFrame([(1, "a"), (1, "a")], "row_id bigint, order_id string")
    back = sinks.write_staging(rows, target)
    assert back.columns == ["row_id", "order_id"] and back.count() == 2


def test_fallback_order_and_errors(spark, tmp_path):
    _write(str(tmp_path / "csv" / "x.csv"), [HEADER, _line(1), _line(2)])
    db = database_source("jdbc:unknown-driver://nowhere/db", "staging_sales")
    df, name = load_with_fallback(spark, [db, csv_source(str(tmp_path / "csv")), excel_source(str(tmp_path / "xl"))])
    assert name == "csv" and df.count() == 2 and df.columns == STAGING_COLUMNS + ["source"]
    assert df.first()["postal_code"] == 5401
    with pytest.raises(NoSourceError) as err:
        load_with_fallback(spark, [db, csv_source(str(tmp_path / "none")), excel_source(str(tmp_path / "xl"))])
    assert "database" in str(err.value) and "csv: no files" in str(err.value) and "excel: no files" in str(err.value)


def test_fallback_gives_every_column_its_value(spark, tmp_path):
    rows = ['7,O-7,2022,1/9/2022,2022-01-12,Standard,C7,"Ann ""B"" Lee",Consumer,Tarn,Elm,North,,West,P7,Office,Desks,"Desk, oak",10.5,3,0.2,-1.25',
            "8,O-8,,2022-02-28,,Express,C8,Bo,Business,Tarn,Elm,North,5401.0,West,P8,Office,Lamps,Lamp,7,1,0,"]
    _write(str(tmp_path / "csv" / "x.csv"), [HEADER, *rows])
    df, _ = load_with_fallback(spark, [database_source("jdbc:unknown-driver://nowhere/db", "staging_sales"), csv_source(str(tmp_path / "csv"))])
    shared = ("Tarn", "Elm", "North")
    assert sorted(map(tuple, df.collect())) == [
        (7, "O-7", 2022, dt.date(2022, 1, 9), dt.date(2022, 1, 12), "Standard", "C7", 'Ann "B" Lee', "Consumer", *shared, None, "West", "P7",
         "Office", "Desks", "Desk, oak", Decimal("10.5000"), 3, Decimal("0.20"), Decimal("-1.2500"), "csv"),
        (8, "O-8", None, dt.date(2022, 2, 28), None, "Express", "C8", "Bo", "Business", *shared, 5401, "West", "P8",
         "Office", "Lamps", "Lamp", Decimal("7.0000"), 1, Decimal("0.00"), None, "csv")]


def test_export_stream_parses_each_file_once(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    # "9,cut" is made up for the test: a line cut short, which is rejected.
    _write(os.path.join(landing, "s1.csv"), [HEADER, _line(1), _line(2), "9,cut"])
    q = export_stream.start_export_stream(spark, landing, out, ckpt)
    q.awaitTermination()
    _write(os.path.join(landing, "s2.csv"), [HEADER, _line(3)])
    q = export_stream.start_export_stream(spark, landing, out, ckpt)
    q.awaitTermination()
    staged = export_stream.read_streamed_staging(spark, out)
    assert sorted(r["row_id"] for r in staged.collect()) == [1, 2, 3]
    assert [(r["file_name"], r["line_no"]) for r in export_stream.read_streamed_rejects(spark, out).collect()] == [
        ("s1.csv", 4)]


def test_export_stream_takes_small_files_together(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for i in range(5):
        _write(os.path.join(landing, f"s{i}.csv"), [HEADER, _line(2 * i), _line(2 * i + 1)])
    export_stream.start_export_stream(spark, landing, out, ckpt).awaitTermination()
    assert [f for f in os.listdir(os.path.join(out, "lines")) if f.startswith("batch_id=")] == ["batch_id=0"]
    staged = export_stream.read_streamed_staging(spark, out).collect()
    assert sorted((r["file_name"], r["line_no"], r["row_id"]) for r in staged) == [
        (f"s{i}.csv", n + 2, 2 * i + n) for i in range(5) for n in (0, 1)]


@pytest.fixture
def few_partitions(spark):
    """A session with 2 shuffle partitions; afterwards it has its own number again."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_shuffles_grow_with_the_table(spark, tmp_path, monkeypatch, few_partitions):
    spark.createDataFrame([], STAGING_SCHEMA).write.parquet(str(tmp_path / "order_lines.parquet"))
    tables.read_order_lines(spark, str(tmp_path))
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2"
    monkeypatch.setattr(sessions, "SHUFFLE_BYTES", 100)
    tables.read_order_lines(spark, str(tmp_path))
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) > 10


@pytest.fixture
def large_merges(spark):
    """A session that merges shuffled partitions up to 256 MB, whatever the number of cores; afterwards it has its own settings again."""
    conf = {"advisoryPartitionSizeInBytes": "256m", "coalescePartitions.parallelismFirst": "false", "coalescePartitions.minPartitionSize": "1"}
    before = {name: spark.conf.get(f"spark.sql.adaptive.{name}") for name in conf}
    for name, value in conf.items():
        spark.conf.set(f"spark.sql.adaptive.{name}", value)
    yield
    for name, value in before.items():
        spark.conf.set(f"spark.sql.adaptive.{name}", value)


def test_cleaned_lines_are_not_merged_into_large_tasks(spark, tmp_path, monkeypatch, large_merges):
    line = {"customer_id": "C1", "product_id": "P1", "order_date": dt.date(2020, 1, 1), "sales": Decimal(1), "quantity": 1}
    rows = [tuple({**line, "row_id": i, "order_id": f"O{i}"}.get(c) for c in STAGING_COLUMNS) for i in range(2000)]
    spark.createDataFrame(rows, STAGING_SCHEMA).write.parquet(str(tmp_path / "order_lines.parquet"))
    monkeypatch.setattr(sessions, "MERGED_BYTES", 1000, raising=False)
    cleaned = clean.clean_staging(tables.read_order_lines(spark, str(tmp_path)))
    assert cleaned.count() == 2000
    assert cleaned.rdd.getNumPartitions() >= 8


def test_create_star_schema_and_display_names(spark, tmp_path):
    paths = sinks.create_star_schema(spark, str(tmp_path / "db"))
    fact = spark.read.parquet(paths["fact_sales"])
    assert fact.count() == 0 and fact.columns == FACT_COLUMNS
    assert dict(fact.dtypes)["sales"] == "decimal(12,4)"
    staged = spark.read.parquet(paths["staging_sales"])
    shown = sinks.to_display_names(staged)
    assert shown.columns[:3] == ["Row ID", "Order ID", "Order Date"] and "Year" not in shown.columns
    assert len(shown.columns) == 21
