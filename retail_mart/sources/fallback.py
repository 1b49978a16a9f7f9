"""Reading order lines from the first source that works.

Sources are tried in order (typically a database table, then CSV exports,
then workbooks). Spark reads lazily, so each candidate is forced with a
one-row read before it is accepted; a file source is skipped when none of
its files exist. The rows of the chosen source come back conformed to the
staging layout with a ``source`` column naming it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_mart.functions import parse_date_text, parse_decimal, parse_integer
from retail_mart.schema import STAGING_SCHEMA
from retail_mart.session import glob_exists
from retail_mart.sources.csv import read_csv_inferred
from retail_mart.sources.excel import read_excel_sheet
from retail_mart.sources.jdbc import read_jdbc


class NoSourceError(RuntimeError):
    """Every source failed; the message lists each source's cause."""


@dataclass
class Source:
    """A named reader; ``files`` (glob patterns) must match something for
    the source to be tried."""

    name: str
    read: Callable[[SparkSession], DataFrame]
    files: Sequence[str] | None = None


def database_source(url: str, table: str, properties: dict[str, str] | None = None) -> Source:
    return Source("database", lambda spark: read_jdbc(spark, url, table=table, properties=properties))


def csv_source(path: str) -> Source:
    return Source("csv", lambda spark: read_csv_inferred(spark, path), [f"{path}/*.csv", f"{path}/*/*.csv"])


def excel_source(path: str, sheet: str = "Data") -> Source:
    return Source("excel", lambda spark: read_excel_sheet(spark, path, sheet), [f"{path}/*.xlsx", f"{path}/*/*.xlsx"])


def _files_exist(spark: SparkSession, patterns: Sequence[str]) -> bool:
    return any(glob_exists(spark, p) for p in patterns)


def conform_to_staging(df: DataFrame) -> DataFrame:
    """Cast loosely typed columns (inferred from text) to the staging types.
    Numbers go through exact decimals; text is parsed as the CSV reader
    parses it; a missing column becomes NULL."""
    have = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for field in STAGING_SCHEMA.fields:
        if field.name not in have:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        col, src, dtype = F.col(field.name), have[field.name], field.dataType
        if src == dtype:
            value = col
        elif isinstance(src, T.StringType):
            if isinstance(dtype, (T.LongType, T.IntegerType)):
                value = parse_integer(col, dtype)
            elif isinstance(dtype, T.DecimalType):
                value = parse_decimal(col, dtype.precision, dtype.scale)
            elif isinstance(dtype, T.DateType):
                value = parse_date_text(col)
            else:
                value = col
        elif isinstance(dtype, (T.LongType, T.IntegerType, T.DecimalType)) and isinstance(src, T.NumericType):
            scale = dtype.scale if isinstance(dtype, T.DecimalType) else 0
            value = F.round(col.try_cast(T.DecimalType(38, 10)), scale).try_cast(dtype)
        else:
            value = col.try_cast(dtype)
        out.append(value.alias(field.name))
    return df.select(*out)


def load_with_fallback(spark: SparkSession, sources: Sequence[Source]) -> tuple[DataFrame, str]:
    """Rows of the first source that can be read, plus its name."""
    causes = []
    for src in sources:
        if src.files is not None and not _files_exist(spark, src.files):
            causes.append(f"{src.name}: no files")
            continue
        try:
            df = src.read(spark)
            df.limit(1).collect()
        except Exception as exc:
            causes.append(f"{src.name}: {str(exc).strip()}")
            continue
        return conform_to_staging(df).withColumn("source", F.lit(src.name)), src.name
    raise NoSourceError("no source could be read: " + "; ".join(causes))
