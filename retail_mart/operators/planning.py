"""Evidence for next year's plans: bundles, discount caps and sales forecasts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_mart.schema import MONEY_SUM
from retail_mart.session import materialize


def _kept_sets(held: DataFrame, min_orders: int, name: str) -> tuple[DataFrame, DataFrame]:
    """The sets of ``held`` (``order``, ``items``) that ``min_orders`` orders hold,
    with their number of orders, and the rows of ``held`` with such a set."""
    counts = materialize(held.groupBy("items").agg(F.count(F.lit(1)).alias("n_orders")).where(F.col("n_orders") >= min_orders), f"{name}_counts")
    return counts, materialize(held.join(counts.select("items"), "items", "left_semi"), f"{name}_held")


def products_bought_together(fact: DataFrame, min_orders: int = 5) -> DataFrame:
    """All sets of two or more products that ``min_orders`` orders contain.

    Returns ``products`` (sorted ids), ``n_orders`` and ``lift``: how much more often the
    set is bought than if its products were bought independently. The sets grow by one
    product at a time: whatever is in a common set is itself common, so an order's larger
    sets are put together from those of its sets that enough orders hold.
    """
    bought = materialize(fact.where(F.col("order_id").isNotNull()).select(F.col("order_id").alias("order"), "product_id").distinct(), "order_products")
    total = bought.agg(F.count_distinct("order")).first()[0]
    if not total:
        return fact.sparkSession.createDataFrame([], "products array<string>, n_orders bigint, lift double")
    single = materialize(bought.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") >= min_orders), "common_products").select(F.col("product_id").alias("product"), F.log(F.col("n") / total).alias("share"))
    common = bought.join(single.select(F.col("product").alias("product_id")), "product_id", "left_semi")
    # Each product with those after it in its order: pairs are made one by one, however long the order is.
    orders = common.groupBy("order").agg(F.sort_array(F.collect_list("product_id")).alias("all")).where(F.size("all") > 1)
    firsts = orders.select("order", "all", F.posexplode("all").alias("at", "first"))
    pairs = firsts.select("order", "first", F.explode(F.slice("all", F.col("at") + 2, F.size("all"))).alias("second"))
    counts, held = _kept_sets(pairs.select("order", F.array("first", "second").alias("items")), min_orders, "product_pairs")
    sets, size = counts, 2
    while not held.isEmpty():
        # Two sets that differ in their last product only make one with both.
        start, last = F.slice("items", 1, size - 1).alias("start"), F.element_at("items", -1)
        left, right = held.select("order", start, "items", last.alias("last")), held.select("order", start, last.alias("next"))
        longer = left.join(right, ["order", "start"]).where(F.col("last") < F.col("next"))
        size += 1
        counts, held = _kept_sets(longer.select("order", F.array_append("items", F.col("next")).alias("items")), min_orders, f"product_sets_{size}")
        sets = sets.unionByName(counts)
    expected = sets.select("items", F.explode("items").alias("product")).join(single, "product").groupBy("items").agg(F.sum("share").alias("share"))
    return sets.join(expected, "items").select(
        F.col("items").alias("products"), "n_orders", F.exp(F.log(F.col("n_orders") / total) - F.col("share")).alias("lift"))


def discount_cap_savings(df: DataFrame, cap: Decimal = Decimal("0.20")) -> DataFrame:
    """Sales and profit per state and sub-category, as they were and with
    discounts capped.

    A line with a higher discount is priced anew at the cap, with the same quantity and
    cost. A discount of 1 hides the list price, so such a line stays as it is. Lines are added up per discount
    first: all lines of one discount are priced by one factor.
    """
    high = (F.col("discount") > F.lit(cap)) & (F.col("discount") < 1)
    sums = df.groupBy("state", "sub_category", F.when(high, F.col("discount")).alias("above")).agg(
        F.sum("sales").alias("sales"), F.sum("profit").alias("profit"), F.count("*").alias("n"))
    factor = F.lit(float(1 - cap)) / (1 - F.col("above").cast("double"))
    gain = F.coalesce(F.col("sales").cast("double") * (factor - 1), F.lit(0.0))
    money = {c: F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM) for c in ("sales", "profit")}
    return sums.withColumn("gain", gain).groupBy("state", "sub_category").agg(
        *[v.alias(c) for c, v in money.items()], *[(v.cast("double") + F.sum("gain")).alias(f"capped_{c}") for c, v in money.items()],
        F.coalesce(F.sum(F.when(F.col("above").isNotNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("n_capped"))


YEARS_WEIGHT = 0.5  # of each year in the level, against the year after it


def _forecast(months: DataFrame) -> DataFrame:
    """Forecasts for the 12 months after the known ones.

    ``months`` holds ``sub_category``, ``back`` (months before the first forecast one,
    from 1) and ``sales``. A sub-category's level is the weighted mean of its yearly sales,
    recent years counting most, each carried forward by the yearly growth of all sales over the last three
    years. It is spread over the year by how all sub-categories together sold in
    each calendar month (the median of the years, so that one lost month does no harm).
    """
    year, spot = F.floor((F.col("back") - 1) / 12), 12 - (F.col("back") - 1) % 12  # of all years, the latest is 0; places count from 1
    oldest = months.agg(F.max("back")).first()[0]
    if oldest is None:
        return months.select("sub_category", F.col("back").alias("spot"), F.lit(0.0).alias("forecast"))
    whole = months.where(year < max(1, oldest // 12)).select("sub_category", "sales", year.alias("year"), spot.alias("spot"))
    of_year = F.sum("sales").over(Window.partitionBy("year"))
    shares = whole.groupBy("year", "spot").agg(F.sum("sales").cast("double").alias("sales")).withColumn("share", F.try_divide("sales", of_year))
    share = {r["spot"]: r["share"] or 0.0 for r in shares.groupBy("spot").agg(F.median("share").alias("share")).collect()}  # at most 12
    totals = {r["year"]: float(r["sales"] or 0) for r in whole.groupBy("year").agg(F.sum("sales").alias("sales")).collect()}
    growth = (totals[0] / totals[2]) ** 0.5 if totals.get(0, 0) > 0 and totals.get(2, 0) > 0 else 1.0
    weights = sum(YEARS_WEIGHT ** y for y in range(max(1, oldest // 12)))
    carried = F.col("sales").cast("double") * growth * F.pow(F.lit(YEARS_WEIGHT * growth), "year")
    level = whole.groupBy("sub_category").agg((F.sum(carried) / weights).alias("level"))
    spots = F.explode(F.array(*[F.struct(F.lit(k).alias("spot"), F.lit(share.get(k, 0.0)).alias("share")) for k in range(1, 13)]))
    return level.select("sub_category", "level", spots.alias("s")).select(
        "sub_category", "s.spot", F.greatest(F.col("level") * F.col("s.share"), F.lit(0.0)).alias("forecast"))


def sales_forecast(df: DataFrame) -> DataFrame:
    """Monthly sales per sub-category: the last 12 months with the forecast
    that the months before them give, and a forecast for the 12 months to come.

    Returns ``sub_category``, ``month_end``, ``actual`` (NULL in the coming year), ``last_year``
    (the sales 12 months earlier) and ``forecast``. Only months are kept after one pass over the lines.
    """
    months = materialize(df.where(F.col("sub_category").isNotNull() & F.col("order_date").isNotNull()).groupBy(
        "sub_category", F.trunc("order_date", "month").alias("month")).agg(F.sum("sales").cast(MONEY_SUM).alias("sales")), "sub_category_months")
    last: dt.date | None = months.agg(F.max("month")).first()[0]
    if last is None:
        return months.select("sub_category", "month", *[F.col("sales").alias(c) for c in ("actual", "last_year")], F.lit(0.0).alias("forecast")).withColumnRenamed("month", "month_end")
    back = F.months_between(F.lit(last), "month").cast("int") + 1
    aged = months.select("sub_category", back.alias("back"), "sales")
    tested = _forecast(aged.where("back > 12").withColumn("back", F.col("back") - 12)).withColumn("ahead", F.col("spot") - 12)
    coming = _forecast(aged).withColumn("ahead", F.col("spot"))
    rows = months.select("sub_category").distinct().select("sub_category", F.explode(F.sequence(F.lit(-11), F.lit(12))).alias("ahead"))
    known = aged.select("sub_category", (1 - F.col("back")).alias("ahead"), "sales")
    earlier = known.select("sub_category", (F.col("ahead") + 12).alias("ahead"), F.col("sales").alias("earlier"))
    out = rows.join(known, ["sub_category", "ahead"], "left").join(earlier, ["sub_category", "ahead"], "left").join(
        tested.unionByName(coming).drop("spot"), ["sub_category", "ahead"], "left")
    zero = lambda c: F.coalesce(c, F.lit(0)).cast(MONEY_SUM)
    return out.select("sub_category", F.last_day(F.add_months(F.lit(last), F.col("ahead"))).alias("month_end"),
                      F.when(F.col("ahead") <= 0, zero("sales")).alias("actual"), zero("earlier").alias("last_year"),
                      F.coalesce("forecast", F.lit(0.0)).alias("forecast"))
