"""Runnable jobs over a folder of input tables.

Each job takes a session and the folder holding ``order_lines``,
``later_lines``, ``export_lines``, ``partner_lines`` and the previous load's ``customer_dim``,
``product_dim`` and ``location_dim`` (Parquet), and returns its result as a
DataFrame. Jobs that write tables write them under the session's shared
work folder (``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_mart.operators import changes, channels, clean, insights, measures, planning, quality, reports, stats
from retail_mart.operators import star as star_ops
from retail_mart.plans import etl
from retail_mart.schema import CUSTOMER_COLUMNS, FACT_COLUMNS, STAGING_COLUMNS
from retail_mart.session import new_work_dir
from retail_mart.sources import csv as csv_src
from retail_mart.sources import sinks
from retail_mart.sources.tables import (
    read_dimensions,
    read_export_lines,
    read_later_lines,
    read_order_lines,
    read_partner_lines,
)

# ------------------------------------------------------------------ inputs


def raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_order_lines(spark, folder)


def built_load(spark: SparkSession, folder: str) -> etl.LoadResult:
    """The star schema of the folder's lines over its previous dimensions.

    Every job builds what it needs from the given tables. To report several
    times over one load, run :func:`etl.load_star_schema` and pass
    ``etl.analysis_frame(etl.read_star(spark, run_dir))`` to the reports.
    """
    return etl.build_star(read_order_lines(spark, folder), read_dimensions(spark, folder))


def cleaned_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's order lines as the load cleans them."""
    return clean.clean_staging(read_order_lines(spark, folder))


def frame(spark: SparkSession, folder: str) -> DataFrame:
    """The analysis frame of the folder's lines. The dimensions are stored first, so
    their sizes are known and the lines aren't shuffled to join a short one."""
    return etl.analysis_frame(etl.stage_dimensions(built_load(spark, folder)).star)


# --------------------------------------------------------------- cleaning


def trim_text_job(spark: SparkSession, folder: str) -> DataFrame:
    return clean.trim_text(raw_lines(spark, folder))


def fill_postal_code_job(spark: SparkSession, folder: str) -> DataFrame:
    return clean.fill_postal_code(raw_lines(spark, folder))


def standardize_categories_job(spark: SparkSession, folder: str) -> DataFrame:
    return clean.category_variants(raw_lines(spark, folder))


def add_shipping_days_job(spark: SparkSession, folder: str) -> DataFrame:
    return clean.add_shipping_days(raw_lines(spark, folder)).select("row_id", "order_date", "ship_date",
                                                                    "shipping_days")


def add_profit_margin_job(spark: SparkSession, folder: str) -> DataFrame:
    return clean.add_profit_margin(raw_lines(spark, folder)).select("row_id", "sales", "profit", "profit_margin")


def clean_staging_job(spark: SparkSession, folder: str) -> DataFrame:
    return cleaned_lines(spark, folder)


def dedup_keep_lowest_job(spark: SparkSession, folder: str) -> DataFrame:
    return clean.dedup_keep_lowest(raw_lines(spark, folder))


def count_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    return clean.count_duplicates(raw_lines(spark, folder))


def drop_duplicates_first_job(spark: SparkSession, folder: str) -> DataFrame:
    return clean.drop_duplicates_first(raw_lines(spark, folder))


def distinct_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    return clean.distinct_dimension(cleaned_lines(spark, folder), CUSTOMER_COLUMNS)


def latest_product_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    lines = cleaned_lines(spark, folder).select("product_id", "row_id", "product_name", "category", "sub_category")
    return clean.latest_per_key(lines, "product_id", "row_id")


# ------------------------------------------------------------ star schema


def join_products_job(spark: SparkSession, folder: str) -> DataFrame:
    star = built_load(spark, folder).star
    return star_ops.join_products(star.fact, star.products)


def denormalize_job(spark: SparkSession, folder: str) -> DataFrame:
    return star_ops.denormalize(built_load(spark, folder).star)


# Dashboard slicer used by the slice job: electronics shipped to the west or east.
SLICE_FILTERS = {"products": {"category": ["Electronics"]}, "locations": {"region": ["West", "East"]}}


def slice_fact_job(spark: SparkSession, folder: str) -> DataFrame:
    return star_ops.slice_fact(built_load(spark, folder).star, SLICE_FILTERS)


def upsert_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the distinct customer rows of the next sheet's cleaned lines into
    the previous customer dimension; fails naming the keys if a customer has
    conflicting rows, and otherwise writes and returns the merged table."""
    source = clean.distinct_dimension(clean.clean_staging(read_later_lines(spark, folder)), CUSTOMER_COLUMNS)
    merged = star_ops.upsert(read_dimensions(spark, folder)["customers"], source, "customer_id", check=True)
    return sinks.write_table(merged, f"{new_work_dir(spark, 'dim_customers')}")


def _write_dim(spark: SparkSession, folder: str, name: str) -> DataFrame:
    load = built_load(spark, folder)
    dim = getattr(load.star, name)
    return sinks.write_table(dim, new_work_dir(spark, f"dim_{name}"))


def build_dim_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    return _write_dim(spark, folder, "customers")


def build_dim_locations_job(spark: SparkSession, folder: str) -> DataFrame:
    return _write_dim(spark, folder, "locations")


def build_dim_products_job(spark: SparkSession, folder: str) -> DataFrame:
    return _write_dim(spark, folder, "products")


def load_fact_sales_job(spark: SparkSession, folder: str, mode: str = "overwrite") -> DataFrame:
    fact = star_ops.load_fact_sales(cleaned_lines(spark, folder))
    return sinks.write_fact(fact, new_work_dir(spark, "fact_sales"), mode)


def quarantined_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    return built_load(spark, folder).quarantine


def load_star_schema_job(spark: SparkSession, folder: str) -> DataFrame:
    _, star = etl.load_star_schema(spark, read_order_lines(spark, folder), read_dimensions(spark, folder),
                                   new_work_dir(spark, "star"))
    return star.fact.select(*FACT_COLUMNS)


def reload_star_schema_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the order lines, then the next sheet over that load, and report
    what the second load did to every dimension key."""
    root = new_work_dir(spark, "star")
    _, first = etl.load_star_schema(spark, read_order_lines(spark, folder), read_dimensions(spark, folder), root)
    _, _, changes = etl.reload_star_schema(spark, read_later_lines(spark, folder), first, root)
    return changes


def build_analysis_frame_job(spark: SparkSession, folder: str) -> DataFrame:
    return frame(spark, folder)


def write_clustered_fact_job(spark: SparkSession, folder: str) -> DataFrame:
    fact = built_load(spark, folder).star.fact
    return sinks.write_clustered(fact, new_work_dir(spark, "fact_clustered"))


def write_staging_job(spark: SparkSession, folder: str) -> DataFrame:
    return sinks.write_staging(raw_lines(spark, folder), new_work_dir(spark, "staging"))


def to_display_names_job(spark: SparkSession, folder: str) -> DataFrame:
    """The raw lines under the headers that people see in the sheet."""
    return sinks.to_display_names(raw_lines(spark, folder))


# ---------------------------------------------------------------- quality


def check_primary_key_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_primary_key(raw_lines(spark, folder), "row_id")


def check_not_null_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null(cleaned_lines(spark, folder))


def check_ranges_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_ranges(cleaned_lines(spark, folder))


def check_foreign_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_foreign_keys(cleaned_lines(spark, folder), read_dimensions(spark, folder))


def check_type_limits_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_type_limits(raw_lines(spark, folder))


def profile_table_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.profile_table(raw_lines(spark, folder))


def missing_values_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.missing_values(frame(spark, folder))


def staging_quality_report_job(spark: SparkSession, folder: str) -> DataFrame:
    load = built_load(spark, folder)
    return quality.staging_quality_report(load.lines, load.star)


# ---------------------------------------------------------------- reports


def category_report_job(spark: SparkSession, folder: str) -> DataFrame:
    star = built_load(spark, folder).star
    return reports.category_report(star.fact, star.products)


def category_verification_job(spark: SparkSession, folder: str) -> DataFrame:
    star = built_load(spark, folder).star
    return reports.category_verification(star.fact, star.products)


def category_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_summary(frame(spark, folder))


def melt_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.melt_metrics(reports.category_summary(frame(spark, folder)))


def subcategory_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.subcategory_summary(frame(spark, folder))


def state_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.state_summary(frame(spark, folder))


def monthly_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_trend(frame(spark, folder))


def top_products_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_products(frame(spark, folder), 10)


def top_states_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_states(reports.state_summary(frame(spark, folder)), 10, "sales")


def bottom_states_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.bottom_states(reports.state_summary(frame(spark, folder)), 5)


def discount_impact_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.discount_impact(frame(spark, folder), 0.20)


def loss_makers_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.loss_makers(frame(spark, folder))


def seasonality_share_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.seasonality_share(frame(spark, folder), (11, 12))


def ship_mode_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.ship_mode_summary(frame(spark, folder))


def segment_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.segment_summary(frame(spark, folder))


def quantity_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.quantity_summary(frame(spark, folder), 5)


# --------------------------------------------------------------- measures


def total_sales_by_region_job(spark: SparkSession, folder: str) -> DataFrame:
    return measures.total_sales(frame(spark, folder), by=["region"])


def total_profit_by_category_job(spark: SparkSession, folder: str) -> DataFrame:
    return measures.total_profit(frame(spark, folder), by=["category"])


def total_orders_by_segment_job(spark: SparkSession, folder: str) -> DataFrame:
    return measures.total_orders(frame(spark, folder), by=["segment"])


def margin_ratio_by_subcategory_job(spark: SparkSession, folder: str) -> DataFrame:
    return measures.profit_margin_ratio(frame(spark, folder), by=["sub_category"])


def order_value_by_segment_job(spark: SparkSession, folder: str) -> DataFrame:
    return measures.average_order_value(frame(spark, folder), by=["segment"])


def daily_sales_ytd_job(spark: SparkSession, folder: str) -> DataFrame:
    return measures.sales_ytd(frame(spark, folder), by=[], grain="day")


def previous_month_by_region_job(spark: SparkSession, folder: str) -> DataFrame:
    return measures.sales_previous_month(frame(spark, folder), by=["region"])


def sales_growth_mom_job(spark: SparkSession, folder: str) -> DataFrame:
    return measures.sales_growth_mom(frame(spark, folder), by=[])


def executive_kpi_cards_job(spark: SparkSession, folder: str) -> DataFrame:
    return measures.executive_kpi_cards(frame(spark, folder))


def dashboard_slice_measures_job(spark: SparkSession, folder: str) -> DataFrame:
    return measures.dashboard_slice_measures(frame(spark, folder))


def monthly_kpi_dashboard_job(spark: SparkSession, folder: str) -> DataFrame:
    return measures.monthly_kpi_dashboard(frame(spark, folder), by=["category"])


def approx_total_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    return measures.approx_total_orders(frame(spark, folder))


# ------------------------------------------------------------- statistics


def correlation_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    return stats.correlation_matrix(frame(spark, folder))


def boxplot_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return stats.boxplot_stats(frame(spark, folder))


def approx_boxplot_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return stats.approx_boxplot_stats(frame(spark, folder))


def outlier_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return stats.outlier_rows(frame(spark, folder), "sales")


def histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    return stats.histogram(frame(spark, folder))


def kde_density_job(spark: SparkSession, folder: str) -> DataFrame:
    return stats.kde_density(frame(spark, folder))


def scatter_points_job(spark: SparkSession, folder: str) -> DataFrame:
    return stats.scatter_points(frame(spark, folder))


def sampled_scatter_points_job(spark: SparkSession, folder: str) -> DataFrame:
    return stats.sampled_scatter_points(stats.scatter_points(frame(spark, folder)), 0.01)


# ------------------------------------------------------------ CSV exports


def read_csv_typed_job(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the export lines; rejected lines are written beside the run."""
    good, rejects = csv_src.parse_staging_lines(read_export_lines(spark, folder))
    sinks.write_table(rejects, new_work_dir(spark, "csv_rejects"))
    return good


def conform_schema_job(spark: SparkSession, folder: str) -> DataFrame:
    return csv_src.conform_lines(read_export_lines(spark, folder))


def parse_dates_job(spark: SparkSession, folder: str) -> DataFrame:
    return csv_src.parse_line_dates(read_export_lines(spark, folder))


def normalize_column_names_job(spark: SparkSession, folder: str) -> DataFrame:
    names, clashes = csv_src.header_columns(read_export_lines(spark, folder))
    sinks.write_table(clashes, new_work_dir(spark, "header_clashes"))
    return names


def csv_category_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store CSV exports -> typed staging -> star schema (no earlier
    dimensions) -> category report. Rejected lines, staging and the star
    tables are written under one run folder."""
    run = new_work_dir(spark, "csv_load")
    good, rejects = csv_src.parse_staging_lines(read_export_lines(spark, folder))
    sinks.write_table(rejects, f"{run}/rejects")
    staging = sinks.write_staging(good.select(*STAGING_COLUMNS), f"{run}/staging")
    _, star = etl.load_star_schema(spark, staging, None, f"{run}/star")
    return reports.category_report(star.fact, star.products)


def load_partner_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Partner files by their own headers; rejected lines and the report of
    missing, unknown and colliding columns are written beside the run."""
    good, rejects, files = csv_src.parse_lines_by_header(read_partner_lines(spark, folder))
    run = new_work_dir(spark, "partner_files")
    sinks.write_table(rejects, f"{run}/rejects")
    sinks.write_table(files, f"{run}/files")
    return good


# --------------------------------------------------------------- findings


def executive_insights_job(spark: SparkSession, folder: str) -> DataFrame:
    return insights.executive_insights(frame(spark, folder))


def ship_mode_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    return insights.ship_mode_retention(frame(spark, folder))


def ship_delay_outliers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Late (and impossibly early) shipments of the next sheet."""
    load = etl.build_star(read_later_lines(spark, folder), read_dimensions(spark, folder))
    return stats.group_outlier_rows(etl.analysis_frame(load.star), "shipping_days", "ship_mode")


def customer_order_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_order_history(frame(spark, folder))


def state_monthly_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.group_monthly_trend(frame(spark, folder), "state")


# ------------------------------------------------ later sheets and planning

# The next sheet holds the orders placed from this day on.
LATER_LINES_SINCE = dt.date(2023, 7, 1)


def _fact_of(lines: DataFrame) -> DataFrame:
    return star_ops.split_fact_rules(clean.clean_staging(lines))[0]


def line_changes_to_months_job(spark: SparkSession, folder: str) -> DataFrame:
    """Month totals of the order lines, brought up to date with the next sheet."""
    root = new_work_dir(spark, "month_totals")
    before = changes.store_months(_fact_of(read_order_lines(spark, folder)), f"{root}/first")
    sheet = sinks.write_table(_fact_of(read_later_lines(spark, folder)), f"{root}/sheet")
    after, changed = changes.restate_months(before, sheet, LATER_LINES_SINCE, f"{root}/second")
    return changes.compare_months(before, after, changed)


def customer_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """The next sheet's fact lines with the customer values of their order
    date. The first load's values hold up to the last order date it saw."""
    root = new_work_dir(spark, "customer_history")
    lines = read_order_lines(spark, folder)
    later = sinks.write_table(clean.clean_staging(read_later_lines(spark, folder)), f"{root}/later_lines")
    first = sinks.write_table(star_ops.build_dim_customers(clean.clean_staging(lines), read_dimensions(spark, folder)["customers"]), f"{root}/first")
    last_day = lines.agg(F.max("order_date")).first()[0]
    history = changes.start_history(first)
    if last_day:
        history = changes.extend_history(history, star_ops.build_dim_customers(later, first), last_day + dt.timedelta(days=1))
    history = sinks.write_table(history, f"{root}/history")
    fact, _ = star_ops.split_fact_rules(later)
    return changes.customers_as_of(fact, history).select(
        "row_id", "order_id", "order_date", "customer_id", "customer_name", "segment", "sales", "profit")


def channel_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customers by the channels they use. Lines and files that don't parse, and
    lines that break a fact rule, are written beside the run."""
    root = new_work_dir(spark, "channels")
    store, bad_store = csv_src.parse_staging_lines(read_export_lines(spark, folder))
    partner, bad_partner, files = csv_src.parse_lines_by_header(read_partner_lines(spark, folder))
    rejects = bad_store.withColumn("channel", F.lit("store")).unionByName(bad_partner.withColumn("channel", F.lit("partner")))
    sinks.write_table(rejects, f"{root}/rejects")
    sinks.write_table(files, f"{root}/files")
    sheets = {"sheet": read_order_lines(spark, folder), "store": store.select(*STAGING_COLUMNS), "partner": partner.select(*STAGING_COLUMNS)}
    fact, quarantine = channels.channel_lines(sheets)
    sinks.write_table(quarantine, f"{root}/quarantine")
    return channels.channel_customers(sinks.write_table(fact, f"{root}/fact"), list(sheets))


def products_bought_together_job(spark: SparkSession, folder: str) -> DataFrame:
    return planning.products_bought_together(_fact_of(read_order_lines(spark, folder)))


def discount_cap_savings_job(spark: SparkSession, folder: str) -> DataFrame:
    return planning.discount_cap_savings(frame(spark, folder))


def sales_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    return planning.sales_forecast(frame(spark, folder))
