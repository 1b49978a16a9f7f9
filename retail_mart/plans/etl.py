"""The load job: raw order lines -> cleaned lines -> validated star schema.

``build_star`` declares the whole load as one lazy plan; ``load_star_schema``
validates it and writes it to a fresh run folder, publishing the run only
after every table is written, so a stopped run never replaces the previous
output and a rerun produces the same tables.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_mart.operators.clean import add_profit_margin, add_shipping_days, clean_staging
from retail_mart.operators.quality import staging_quality_report
from retail_mart.operators.star import (
    Star,
    build_dim_customers,
    build_dim_locations,
    build_dim_products,
    denormalize,
    split_fact_rules,
)
from retail_mart.schema import ANALYSIS_COLUMNS, CUSTOMER_COLUMNS, FACT_COLUMNS, LOCATION_COLUMNS, PRODUCT_COLUMNS
from retail_mart.session import list_folders, materialize, path_exists
from retail_mart.sources.sinks import write_clustered, write_table

T = TypeVar("T")

DIMENSIONS = {"customers": CUSTOMER_COLUMNS, "locations": LOCATION_COLUMNS, "products": PRODUCT_COLUMNS}


@dataclass
class LoadResult:
    """A built star schema plus the lines the load sets aside."""

    lines: DataFrame
    star: Star
    quarantine: DataFrame


def build_star(raw_lines: DataFrame, existing: dict[str, DataFrame] | None = None,
               materialize_lines: bool = True) -> LoadResult:
    """Declare the load: clean the lines, upsert the three dimensions over
    ``existing`` (customers, locations, products), and split the cleaned
    lines into fact lines and quarantined rule breakers.

    The cleaned lines feed the fact, the quarantine and all three
    dimensions, so they are written once to the shared work folder
    (``materialize_lines``) and every branch reads that copy rather than
    repeating the two cleaning shuffles.
    """
    lines = clean_staging(raw_lines)
    if materialize_lines:
        lines = materialize(lines)
    return star_from_lines(lines, existing)


def star_from_lines(lines: DataFrame, existing: dict[str, DataFrame] | None = None) -> LoadResult:
    """The star schema and quarantine over already cleaned lines."""
    existing = existing or {}
    fact, quarantine = split_fact_rules(lines)
    star = Star(
        fact=fact,
        customers=build_dim_customers(lines, existing.get("customers")),
        locations=build_dim_locations(lines, existing.get("locations")),
        products=build_dim_products(lines, existing.get("products")),
    )
    return LoadResult(lines=lines, star=star, quarantine=quarantine)


class LoadRefusedError(RuntimeError):
    """Validation found violations that the load cannot set aside."""


# Rules whose violations refuse the whole load; value rules only quarantine.
BLOCKING_RULES = ("pk_row_id", "fk_customer_id", "fk_postal_code", "fk_product_id")


def validate(result: LoadResult) -> dict[str, int]:
    """Count every star-schema rule violation; raise on a blocking one."""
    report = staging_quality_report(result.lines, result.star)
    counts = {r["rule"]: int(r["n"]) for r in report.collect()}
    blocking = {k: v for k, v in counts.items() if k in BLOCKING_RULES and v}
    if blocking:
        raise LoadRefusedError(f"load refused: {blocking}")
    return counts


def _publish(spark: SparkSession, run_dir: str, counts: dict[str, int]) -> None:
    """Mark a run complete by writing its manifest table last; a run folder
    without ``manifest/_SUCCESS`` is an interrupted run and is never read."""
    rows = [(rule, n) for rule, n in sorted(counts.items())]
    spark.createDataFrame(rows, "rule string, n bigint").coalesce(1).write.mode("overwrite").parquet(
        f"{run_dir}/manifest"
    )


def is_complete(spark: SparkSession, run_dir: str) -> bool:
    return path_exists(spark, f"{run_dir}/manifest/_SUCCESS")


def at_once(*jobs: Callable[[], T]) -> list[T]:
    """Run independent Spark jobs side by side, which keeps the cluster busy
    while any one of them has few tasks left."""
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        return [started.result() for started in [pool.submit(job) for job in jobs]]


def stage_dimensions(result: LoadResult) -> LoadResult:
    """The load with its dimensions computed and stored in the shared work
    folder, so that validating and writing them doesn't compute them again."""
    stored = at_once(*[partial(materialize, getattr(result.star, name), f"dim_{name}") for name in DIMENSIONS])
    return replace(result, star=replace(result.star, **dict(zip(DIMENSIONS, stored))))


def write_star(result: LoadResult, run_dir: str) -> None:
    """Write the dimensions, the quarantine and the fact side by side.

    The fact is range-partitioned on order date, so each task writes
    a narrow date range (spreading a busy year over many tasks instead of
    one), sorted within the task, into one folder per order year: a year
    filter prunes folders and a date range skips files by their min/max
    statistics.
    """
    star = result.star
    tables = {f"dim_{name}": getattr(star, name) for name in DIMENSIONS} | {"quarantine": result.quarantine}
    at_once(partial(write_clustered, star.fact, f"{run_dir}/fact_sales"),
            *[partial(write_table, table, f"{run_dir}/{name}") for name, table in tables.items()])


def read_star(spark: SparkSession, run_dir: str) -> Star:
    """Read a published run back as a :class:`Star`."""
    return Star(
        fact=spark.read.parquet(f"{run_dir}/fact_sales").select(*FACT_COLUMNS),
        customers=spark.read.parquet(f"{run_dir}/dim_customers"),
        locations=spark.read.parquet(f"{run_dir}/dim_locations"),
        products=spark.read.parquet(f"{run_dir}/dim_products"),
    )


def load_star_schema(
    spark: SparkSession,
    raw_lines: DataFrame,
    existing: dict[str, DataFrame] | None,
    out_root: str,
) -> tuple[str, Star]:
    """Clean, validate and write a star schema into a new run folder under
    ``out_root``; returns the run folder and its tables read back.

    The run is written under a unique name and marked complete by a manifest
    written last, so readers of the latest complete run never see a
    half-written load, and an interrupted run is simply ignored.
    """
    return publish_load(spark, build_star(raw_lines, existing), out_root)


def publish_load(spark: SparkSession, result: LoadResult, out_root: str) -> tuple[str, Star]:
    """Validate a built load and write it as a complete run (see
    :func:`load_star_schema`)."""
    result = stage_dimensions(result)
    counts = validate(result)
    run_dir = f"{out_root.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"
    write_star(result, run_dir)
    _publish(spark, run_dir, counts)
    return run_dir, read_star(spark, run_dir)


def reload_star_schema(spark: SparkSession, raw_lines: DataFrame, previous: Star,
                       out_root: str) -> tuple[str, Star, DataFrame]:
    """Load the next sheet over a previous load: its lines replace the fact,
    and its dimension rows are upserted into the previous dimensions.

    Returns the new run folder, its tables, and what became of every dimension
    key (see :func:`dimension_changes`). The previous run's tables are only
    read, so they stay intact if this load is refused or stops.
    """
    existing = {name: getattr(previous, name) for name in DIMENSIONS}
    result = build_star(raw_lines, existing)
    run_dir, star = publish_load(spark, result, out_root)
    return run_dir, star, dimension_changes(previous, star, result.lines)


def dimension_changes(before: Star, after: Star, lines: DataFrame) -> DataFrame:
    """(dimension, key_value, change) for every dimension key of ``after``:
    ``added`` if ``before`` lacks it, ``changed`` if another column differs,
    and otherwise ``unchanged`` if the loaded ``lines`` hold the key or
    ``kept`` if they don't."""
    parts = []
    for name, (key, *rest) in DIMENSIONS.items():
        old = getattr(before, name).select(key, F.struct(*rest).alias("old"))
        new = getattr(after, name).select(key, F.struct(*rest).alias("new"))
        loaded = lines.select(key).distinct().withColumn("loaded", F.lit(True))
        change = (
            F.when(F.col("old").isNull(), "added")
            .when(~F.col("new").eqNullSafe(F.col("old")), "changed")
            .when(F.col("loaded"), "unchanged")
            .otherwise("kept")
        )
        parts.append(new.join(old, key, "left").join(loaded, key, "left").select(
            F.lit(name).alias("dimension"), F.col(key).cast("string").alias("key_value"), change.alias("change")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def analysis_frame(star: Star) -> DataFrame:
    """The wide analysis frame: the fact joined to all three dimensions, with
    shipping days and the line's profit margin.

    Lines repeating (order, customer, product, sales) keep only their lowest
    row id. The fact already guarantees that without another shuffle: its
    order_id and sales are non-NULL by the fact rules, the inner joins drop
    NULL customer and product ids, and the cleaning dropped every later line
    of a key with no NULL in it.
    """
    wide = add_profit_margin(add_shipping_days(denormalize(star)))
    return wide.select(*ANALYSIS_COLUMNS)


def latest_complete_run(spark: SparkSession, root: str) -> str | None:
    """The most recently published complete run under ``root``."""
    runs = [(mtime, name) for name, mtime in list_folders(spark, root)
            if name.startswith("run-") and is_complete(spark, f"{root.rstrip('/')}/{name}")]
    return f"{root.rstrip('/')}/{max(runs)[1]}" if runs else None
