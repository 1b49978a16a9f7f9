"""Reading the raw and dimension tables of a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retail_mart.schema import STAGING_COLUMNS
from retail_mart.session import fit_shuffles

# Tables this library reads from an input folder.
ORDER_LINES = "order_lines"
LATER_LINES = "later_lines"
EXPORT_LINES = "export_lines"
PARTNER_LINES = "partner_lines"
CUSTOMER_DIM = "customer_dim"
PRODUCT_DIM = "product_dim"
LOCATION_DIM = "location_dim"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet``, with shuffles as fine as its size asks for."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    fit_shuffles(spark, path)
    return spark.read.parquet(path)


def read_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order lines in the 22-column staging layout."""
    return read_table(spark, folder, ORDER_LINES).select(*STAGING_COLUMNS)


def read_later_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The next sheet of raw order lines, in the same layout."""
    return read_table(spark, folder, LATER_LINES).select(*STAGING_COLUMNS)


def read_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """CSV export files as (file_name, line_no, line) rows."""
    return read_table(spark, folder, EXPORT_LINES).select("file_name", "line_no", "line")


def read_partner_lines(spark: SparkSession, folder: str) -> DataFrame:
    """CSV files of partner shops as (file_name, line_no, line) rows."""
    return read_table(spark, folder, PARTNER_LINES).select("file_name", "line_no", "line")


def read_dimensions(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The dimensions of the previous load, by star-schema name."""
    return {
        "customers": read_table(spark, folder, CUSTOMER_DIM),
        "locations": read_table(spark, folder, LOCATION_DIM),
        "products": read_table(spark, folder, PRODUCT_DIM),
    }
