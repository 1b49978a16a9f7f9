"""Order workbooks (.xlsx): the sheet named ``Data`` of many files.

Spark has no workbook reader, so each file is read as one binary row and
decoded inside a task (a workbook is a zip archive that cannot be split,
so the file is the unit of parallelism). The task only turns the sheet's
XML into rows of cell texts, streaming them out in chunks; matching
columns by header name and typing the values happen afterwards as Spark
expressions, the same typing the CSV reader uses.
"""

from __future__ import annotations

import datetime as dt
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from functools import lru_cache, partial
from io import BytesIO
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_mart.functions import parse_date_text, parse_decimal, parse_integer
from retail_mart.schema import DISPLAY_NAMES, STAGING_SCHEMA
from retail_mart.session import ship_package

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Built-in number formats that display dates (ECMA-376, 18.8.30).
_DATE_FORMAT_IDS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}
_ROW, _CELL, _VALUE, _TEXT = (f"{_NS}{tag}" for tag in ("row", "c", "v", "t"))

CELLS_SCHEMA = "path string, row_num bigint, header array<string>, cells array<string>"
_CHUNK = 5000


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    out = []
    for _, el in ElementTree.iterparse(zf.open("xl/sharedStrings.xml")):
        if el.tag == f"{_NS}si":
            out.append("".join(t.text or "" for t in el.iter(f"{_NS}t")))
            el.clear()
    return out


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    """Indexes of the cell formats that display dates."""
    if "xl/styles.xml" not in zf.namelist():
        return set()
    root = ElementTree.parse(zf.open("xl/styles.xml")).getroot()
    custom = set()
    fmts = root.find(f"{_NS}numFmts")
    for fmt in fmts if fmts is not None else []:
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", fmt.get("formatCode", "")).lower()
        if any(ch in code for ch in "dy") or ("m" in code and "h" not in code and "s" not in code):
            custom.add(int(fmt.get("numFmtId")))
    xfs = root.find(f"{_NS}cellXfs")
    return {i for i, xf in enumerate(xfs if xfs is not None else [])
            if int(xf.get("numFmtId", "0")) in _DATE_FORMAT_IDS | custom}


def _sheet_member(zf: zipfile.ZipFile, sheet: str) -> tuple[str | None, bool]:
    """Zip member of the named sheet, and whether the workbook counts dates
    from 1904."""
    wb = ElementTree.parse(zf.open("xl/workbook.xml")).getroot()
    pr = wb.find(f"{_NS}workbookPr")
    date1904 = pr is not None and pr.get("date1904") in ("1", "true")
    rid = None
    for s in wb.iter(f"{_NS}sheet"):
        if s.get("name") == sheet:
            rid = s.get(f"{_REL_NS}id")
    if rid is None:
        return None, date1904
    rels = ElementTree.parse(zf.open("xl/_rels/workbook.xml.rels")).getroot()
    for rel in rels.iter(f"{_PKG_REL_NS}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return (target if target.startswith("xl/") else f"xl/{target}"), date1904
    return None, date1904


@lru_cache(maxsize=20_000)
def _serial_to_iso(value: str, date1904: bool) -> str:
    base = dt.date(1904, 1, 1) if date1904 else dt.date(1899, 12, 30)
    return (base + dt.timedelta(days=int(float(value)))).isoformat()


def sheet_rows(content: bytes, sheet: str) -> Iterator[tuple[int, list[str | None]]]:
    """(row number, cell texts) of one sheet, streamed: shared and inline
    strings resolved, date cells as ISO dates, numbers as written, skipped
    cells as None."""
    with zipfile.ZipFile(BytesIO(content)) as zf:
        member, date1904 = _sheet_member(zf, sheet)
        if member is None:
            return
        strings = _shared_strings(zf)
        dates = _date_styles(zf)
        row_num = 0
        columns: dict[str, int] = {}  # by letters, as "AB"
        for _, row in ElementTree.iterparse(zf.open(member)):
            if row.tag != _ROW:
                continue
            row_num = int(row.get("r", row_num + 1))
            cells: list[str | None] = []
            for i, c in enumerate(row.iterfind(_CELL)):
                letters = c.get("r", "").rstrip("0123456789")
                if letters not in columns:
                    columns[letters] = _column_index(letters)
                col = columns[letters] if letters else i
                kind, text = c.get("t", "n"), c.findtext(_VALUE) or None
                if kind == "inlineStr":
                    text = "".join(t.text or "" for t in c.iter(_TEXT))
                elif text is None:
                    pass
                elif kind == "s":
                    text = strings[int(text)]
                elif kind == "b":
                    text = "TRUE" if text == "1" else "FALSE"
                elif kind == "n" and int(c.get("s", "0")) in dates:
                    text = _serial_to_iso(text, date1904)
                elif kind == "n" and ("e" in text or "E" in text):
                    text = format(Decimal(text), "f")  # 1E-4 is 0.0001
                if col == len(cells):
                    cells.append(text)
                else:
                    cells.extend([None] * (col + 1 - len(cells)))
                    cells[col] = text
            row.clear()
            yield row_num, cells


def _decode_workbooks(sheet: str, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            buf, header = [], None
            for row_num, cells in sheet_rows(bytes(content), sheet):
                if header is None:
                    header = cells
                    continue
                buf.append((path, row_num, header, cells))
                if len(buf) >= _CHUNK:
                    yield pd.DataFrame(buf, columns=["path", "row_num", "header", "cells"])
                    buf = []
            if buf:
                yield pd.DataFrame(buf, columns=["path", "row_num", "header", "cells"])


def read_sheet_cells(spark: SparkSession, path: str, sheet: str = "Data") -> DataFrame:
    """(path, row_num, header, cells) of the rows below the header, in the
    named sheet of every .xlsx under ``path``."""
    ship_package(spark)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(path).select("path", "content"))
    return files.mapInPandas(partial(_decode_workbooks, sheet), CELLS_SCHEMA)


def _header_key(text: F.Column) -> F.Column:
    return F.regexp_replace(F.lower(F.trim(text)), "[ -]", "_")


def typed_sheet_rows(cells: DataFrame) -> DataFrame:
    """Sheet rows -> typed staging rows, columns matched by header name
    (display names or snake_case, any case and padding)."""
    positions = F.map_from_arrays(
        F.transform("header", lambda h, i: F.when(F.coalesce(F.trim(h), F.lit("")) == "", F.concat(F.lit(" blank "), i.cast("string")))
                    .otherwise(_header_key(h))),
        F.sequence(F.lit(1), F.size("header")))
    data = cells.withColumn("positions", positions)
    out = []
    for field in STAGING_SCHEMA.fields:
        keys = [field.name, DISPLAY_NAMES[field.name].lower().replace(" ", "_").replace("-", "_")]
        pos = F.coalesce(*[F.try_element_at(F.col("positions"), F.lit(k)) for k in keys])
        text = F.try_element_at(F.col("cells"), pos)
        dtype = field.dataType
        if isinstance(dtype, (T.LongType, T.IntegerType)):
            value = parse_integer(text, dtype)
        elif isinstance(dtype, T.DecimalType):
            value = parse_decimal(text, dtype.precision, dtype.scale)
        elif isinstance(dtype, T.DateType):
            value = parse_date_text(text)
        else:
            value = text
        out.append(value.alias(field.name))
    return data.select(*out)


def read_excel_sheet(spark: SparkSession, path: str, sheet: str = "Data") -> DataFrame:
    """Typed staging rows from the named sheet of every workbook under ``path``."""
    return typed_sheet_rows(read_sheet_cells(spark, path, sheet))
