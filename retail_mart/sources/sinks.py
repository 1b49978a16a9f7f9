"""Table writers. Each writes Parquet and returns the table read back, so a
caller continues from what is stored, with the lineage cut at the write."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark.sql import SparkSession

from retail_mart.schema import DISPLAY_NAMES, FACT_COLUMNS, STAGING_SCHEMA, STAR_SCHEMAS

# Fact key columns that get Parquet bloom filters, so point lookups of one
# customer or product skip row groups that cannot hold it.
BLOOM_FILTER_COLUMNS = ("customer_id", "product_id")


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and read it back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def write_staging(df: DataFrame, path: str) -> DataFrame:
    """Replace the staging table at ``path`` with ``df``: rows and schema
    are both replaced, and no index or extra column is added."""
    return write_table(df, path, "overwrite")


def write_fact(fact: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Load the fact table: ``overwrite`` replaces earlier rows, ``append``
    keeps them and adds the new ones."""
    if mode not in ("overwrite", "append"):
        raise ValueError(f"mode must be overwrite or append, not {mode!r}")
    return write_table(fact.select(*FACT_COLUMNS), path, mode)


def write_clustered(fact: DataFrame, path: str, date_col: str = "order_date", key_col: str = "row_id") -> DataFrame:
    """Write the fact with one folder per order year, rows sorted by order
    date within each year, and read it back with ``order_year``.

    Range partitioning on (date, key) gives each task a narrow, even slice
    of dates, so a busy year is spread over many tasks and every file covers
    a short date range: a year filter prunes folders and a date-range filter
    skips files by their min/max statistics.
    """
    out = (
        fact.withColumn("order_year", F.year(date_col))
        .repartitionByRange(date_col, key_col)
        # The year leads the sort because the partitioned writer needs rows
        # grouped by it; with the date next, no further (unstable) sort is
        # added and each file stays in date order.
        .sortWithinPartitions("order_year", date_col, key_col)
    )
    writer = out.write.mode("overwrite").partitionBy("order_year")
    for c in BLOOM_FILTER_COLUMNS:
        if c in fact.columns:
            writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true")
    writer.parquet(path)
    return fact.sparkSession.read.parquet(path).select(*fact.columns, "order_year")


def create_star_schema(spark: SparkSession, root: str) -> dict[str, str]:
    """Replace the staging table and the four star tables under ``root``
    with empty tables of their declared types; returns their paths."""
    tables = {"staging_sales": STAGING_SCHEMA, **STAR_SCHEMAS}
    paths = {}
    for name, schema in tables.items():
        path = f"{root.rstrip('/')}/{name}"
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


def to_display_names(df: DataFrame) -> DataFrame:
    """The 21 analysis columns under their display headers ('Row ID' ...
    'Profit'); the raw ``year`` column is not carried."""
    cols = [c for c in DISPLAY_NAMES if c != "year" and c in df.columns]
    return df.select(*[F.col(c).alias(DISPLAY_NAMES[c]) for c in cols])
