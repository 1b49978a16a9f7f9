"""Star schema: dimension upserts, fact projection, fact rules and joins.

Dimensions are type-1 (overwritten attributes, never deleted keys). An
upsert is expressed as an anti-join of the old dimension against the new
keys plus a union, because Parquet tables have no MERGE; the result is
written to a new folder by the load job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_mart.schema import (
    CUSTOMER_COLUMNS,
    DENORMALIZED_COLUMNS,
    FACT_COLUMNS,
    FACT_REQUIRED,
    LOCATION_COLUMNS,
    PRODUCT_COLUMNS,
)
from retail_mart.session import materialize, new_work_dir


class UpsertConflictError(ValueError):
    """Two or more source rows share one dimension key."""


def conflicting_keys(source: DataFrame, key: str) -> DataFrame:
    """Keys held by two or more source rows, with their row count."""
    return source.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def upsert(target: DataFrame | None, source: DataFrame, key: str, check: bool = True) -> DataFrame:
    """Merge ``source`` into ``target`` on ``key``: new keys are inserted,
    known keys take the source's attributes, nothing is deleted.

    With ``check`` the source is computed once, into the shared work folder,
    and verified to hold each key once; on a conflict
    :class:`UpsertConflictError` is raised before anything of the target can be
    written. Every conflicting key is written to a table beside it, and the
    message names the table, the number of keys and the first of them.
    """
    source = source.where(F.col(key).isNotNull())
    if check:
        source = materialize(source, "upsert_source")
        conflicts = conflicting_keys(source, key)
        first = [r[key] for r in conflicts.orderBy(key).select(key).limit(20).collect()]
        if first:
            path = new_work_dir(source.sparkSession, "upsert_conflicts")
            conflicts.write.parquet(path)
            total = source.sparkSession.read.parquet(path).count()
            more = " ..." if total > len(first) else ""
            raise UpsertConflictError(f"{total} {key} values have conflicting source rows (all listed in {path}): "
                                      f"{', '.join(map(str, first))}{more}")
    if target is None:
        return source
    target = target.select(*source.columns)
    kept = target.join(source.select(key), on=key, how="left_anti")
    return kept.unionByName(source)


def _latest_attributes(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per key (the first column) the attributes of its latest line; a NULL
    row id counts as the latest. Lines are first reduced to the few variants of
    each key, so what is ranked is about as long as the dimension."""
    key, *attributes = columns
    rank = F.max(F.coalesce("row_id", F.lit((1 << 63) - 1)))
    variants = lines.where(F.col(key).isNotNull()).groupBy(*columns).agg(rank.alias("rank"))
    latest = variants.groupBy(key).agg(F.max_by(F.struct(*attributes), "rank").alias("latest"))
    return latest.select(key, "latest.*")


def build_dim_customers(lines: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Customers of the cleaned lines with the name and segment of each
    customer's latest line (highest row id), upserted into ``existing``."""
    return upsert(existing, _latest_attributes(lines, CUSTOMER_COLUMNS), "customer_id", check=False)


def build_dim_locations(lines: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Postal codes of the cleaned lines with the address of each code's
    latest line, upserted into ``existing``. All lines without a postal code
    share the 99999 sentinel, so they merge into one row."""
    return upsert(existing, _latest_attributes(lines, LOCATION_COLUMNS), "postal_code", check=False)


def build_dim_products(lines: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Products of the cleaned lines with the name and categories of each
    product's latest line, whatever its dates, upserted into ``existing``."""
    return upsert(existing, _latest_attributes(lines, PRODUCT_COLUMNS), "product_id", check=False)


def load_fact_sales(lines: DataFrame) -> DataFrame:
    """Project cleaned lines onto the twelve fact columns (``year`` is dropped)."""
    return lines.select(*FACT_COLUMNS)


RANGE_RULE_NAMES = ["range_sales", "range_quantity", "range_discount"]


def range_rules() -> dict[str, Column]:
    """Fact value rules as conditions that hold for a breaking line; a NULL
    value passes a range rule."""
    return {
        "range_sales": F.col("sales") < 0,
        "range_quantity": F.col("quantity") <= 0,
        "range_discount": (F.col("discount") < 0) | (F.col("discount") > 1),
    }


def broken_rules(df: DataFrame) -> Column:
    """Sorted array of the fact rules a line breaks (empty when it keeps all)."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"not_null_{c}")) for c in FACT_REQUIRED]
    checks += [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in range_rules().items()]
    return F.array_sort(F.filter(F.array(*checks), lambda r: r.isNotNull()))


def split_fact_rules(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(fact lines keeping every rule, quarantined lines with their rules)."""
    tagged = lines.withColumn("rules", broken_rules(lines))
    fact = tagged.where(F.size("rules") == 0).select(*FACT_COLUMNS)
    quarantine = tagged.where(F.size("rules") > 0).select("row_id", "order_id", "rules")
    return fact, quarantine


def join_products(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Fact lines with their product's name and categories (inner join)."""
    return fact.join(products.select(*PRODUCT_COLUMNS), on="product_id", how="inner").select(
        *FACT_COLUMNS, "product_name", "category", "sub_category"
    )


@dataclass
class Star:
    """The four star-schema tables (lazy DataFrames or tables read back)."""

    fact: DataFrame
    customers: DataFrame
    locations: DataFrame
    products: DataFrame


def denormalize(star: Star) -> DataFrame:
    """Fact joined to all three dimensions; a NULL or unknown key drops the line.

    The joins are plain equi-joins: Spark broadcasts a dimension when its
    measured size is under the broadcast threshold and otherwise shuffles,
    splitting a hot customer or product with adaptive skew handling. Customers,
    the longest dimension, come last: their names are then never shuffled with the
    lines, and a report by customer finds the lines already together.
    """
    joined = (
        star.fact.join(star.locations.select(*LOCATION_COLUMNS), "postal_code", "inner")
        .join(star.products.select(*PRODUCT_COLUMNS), "product_id", "inner")
        .join(star.customers.select(*CUSTOMER_COLUMNS), "customer_id", "inner")
    )
    return joined.select(*DENORMALIZED_COLUMNS)


def slice_fact(star: Star, filters: Mapping[str, Mapping[str, Sequence]] | None = None) -> DataFrame:
    """Restrict the fact by filters on dimension attributes, as a slicer does.

    ``filters`` maps a dimension name (customers, locations, products) to
    ``{attribute: allowed values}``. Each filtered dimension becomes a
    semi-join on its key; unfiltered dimensions are not joined at all, so
    lines with NULL or unknown keys for them stay.
    """
    dims = {"customers": (star.customers, "customer_id"), "locations": (star.locations, "postal_code"),
            "products": (star.products, "product_id")}
    fact = star.fact
    for name, attrs in (filters or {}).items():
        dim, key = dims[name]
        cond = F.lit(True)
        for attr, values in attrs.items():
            cond = cond & F.col(attr).isin(list(values))
        fact = fact.join(dim.where(cond).select(key), on=key, how="left_semi")
    return fact.select(*FACT_COLUMNS)
