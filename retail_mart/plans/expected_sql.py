"""Plain-SQL statements of what the jobs in ``jobs.py`` return.

Each constant is one query, written for DuckDB over the input tables
registered as views under their names (order_lines, later_lines, export_lines,
partner_lines, customer_dim, product_dim, location_dim). Queries over the star schema
start from the common table expressions in ``star_load.sql``. The test
suite runs them against the same files and compares results with the
Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

STAR_LOAD_CTES = (Path(__file__).with_name("star_load.sql")).read_text()


def over_star(body: str) -> str:
    """A query over the star-load CTEs."""
    return STAR_LOAD_CTES + "\n" + body


def over_later_star(body: str) -> str:
    """A query over the same expressions for the next sheet's lines."""
    return STAR_LOAD_CTES.replace("FROM order_lines", "FROM later_lines") + "\n" + body


STAGING_SELECT = """row_id, order_id, year, order_date, ship_date, ship_mode, customer_id, customer_name, segment,
country, city, state, postal_code, region, product_id, category, sub_category, product_name, sales, quantity,
discount, profit"""

FACT_SELECT = """row_id, order_id, order_date, ship_date, ship_mode, customer_id, postal_code, product_id, sales,
quantity, discount, profit"""

# ---------------------------------------------------------------- cleaning

TRIM_TEXT_SQL = """
SELECT row_id, order_id, year, order_date, ship_date, ship_mode, trim(customer_id) AS customer_id,
       trim(customer_name) AS customer_name, segment, trim(country) AS country, trim(city) AS city,
       trim(state) AS state, postal_code, region, trim(product_id) AS product_id, category, sub_category,
       trim(product_name) AS product_name, sales, quantity, discount, profit
FROM order_lines
"""

FILL_POSTAL_CODE_SQL = f"""
SELECT * REPLACE (coalesce(postal_code, 99999) AS postal_code) FROM (SELECT {STAGING_SELECT} FROM order_lines)
"""

STANDARDIZE_CATEGORIES_SQL = """
WITH pairs AS (SELECT DISTINCT category AS raw_category, sub_category AS raw_sub_category FROM order_lines)
SELECT raw_category, raw_sub_category,
  CASE WHEN raw_category IS NOT NULL THEN array_to_string(list_transform(
    regexp_extract_all(trim(raw_category), '([\\p{L}\\p{N}]+|[^\\p{L}\\p{N}]+)'),
    lambda t: CASE WHEN regexp_matches(t, '^[\\p{L}\\p{N}]') THEN upper(t[1]) || lower(t[2:]) ELSE t END), '')
  END AS category,
  CASE WHEN raw_sub_category IS NOT NULL THEN array_to_string(list_transform(
    regexp_extract_all(trim(raw_sub_category), '([\\p{L}\\p{N}]+|[^\\p{L}\\p{N}]+)'),
    lambda t: CASE WHEN regexp_matches(t, '^[\\p{L}\\p{N}]') THEN upper(t[1]) || lower(t[2:]) ELSE t END), '')
  END AS sub_category
FROM pairs
"""

ADD_SHIPPING_DAYS_SQL = """
SELECT row_id, order_date, ship_date, CAST(ship_date - order_date AS INTEGER) AS shipping_days FROM order_lines
"""

ADD_PROFIT_MARGIN_SQL = """
SELECT row_id, sales, profit,
       CASE WHEN sales = 0 THEN NULL ELSE CAST(profit AS DOUBLE) / CAST(sales AS DOUBLE) END AS profit_margin
FROM order_lines
"""

CLEAN_STAGING_SQL = over_star(f"SELECT {STAGING_SELECT} FROM clean_lines")

DEDUP_KEEP_LOWEST_SQL = f"""
WITH lowest AS (
  SELECT order_id, customer_id, product_id, sales, min(row_id) AS lowest_id FROM order_lines
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL AND sales IS NOT NULL
  GROUP BY ALL
)
SELECT {", ".join("o." + c.strip() for c in STAGING_SELECT.replace(chr(10), " ").split(","))}
FROM order_lines o LEFT JOIN lowest l
  ON o.order_id = l.order_id AND o.customer_id = l.customer_id AND o.product_id = l.product_id AND o.sales = l.sales
WHERE l.lowest_id IS NULL OR o.row_id IS NULL OR o.row_id <= l.lowest_id
"""

COUNT_DUPLICATES_SQL = """
WITH g AS (SELECT count(*) AS n FROM order_lines GROUP BY order_id, customer_id, product_id, sales)
SELECT CAST(coalesce(sum(n) - count(*), 0) AS BIGINT) AS duplicate_count, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows
FROM g
"""

DROP_DUPLICATES_FIRST_SQL = f"""
SELECT {STAGING_SELECT} FROM order_lines
QUALIFY row_number() OVER (PARTITION BY order_id, customer_id, product_id, sales ORDER BY row_id NULLS LAST) = 1
"""

DISTINCT_CUSTOMERS_SQL = over_star("SELECT DISTINCT customer_id, customer_name, segment FROM clean_lines")

LATEST_PRODUCT_LINES_SQL = over_star("""
SELECT product_id, row_id, product_name, category, sub_category FROM clean_lines
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY row_id DESC NULLS FIRST) = 1
""")

# ------------------------------------------------------------- star schema

JOIN_PRODUCTS_SQL = over_star(f"""
SELECT {", ".join("f." + c.strip() for c in FACT_SELECT.replace(chr(10), " ").split(","))},
       p.product_name, p.category, p.sub_category
FROM fact f JOIN dim_products p ON f.product_id = p.product_id
""")

DENORMALIZE_SQL = over_star("""
SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country, city,
       state, postal_code, region, product_id, category, sub_category, product_name, sales, quantity, discount,
       profit
FROM frame
""")

SLICE_FACT_SQL = over_star(f"""
SELECT {FACT_SELECT} FROM fact
WHERE product_id IN (SELECT product_id FROM dim_products WHERE category IN ('Electronics'))
  AND postal_code IN (SELECT postal_code FROM dim_locations WHERE region IN ('West', 'East'))
""")

BUILD_DIM_CUSTOMERS_SQL = over_star("SELECT customer_id, customer_name, segment FROM dim_customers")
BUILD_DIM_LOCATIONS_SQL = over_star("SELECT postal_code, city, state, country, region FROM dim_locations")
BUILD_DIM_PRODUCTS_SQL = over_star("SELECT product_id, product_name, category, sub_category FROM dim_products")

UPSERT_CUSTOMERS_SQL = over_later_star("""
, source AS (SELECT DISTINCT customer_id, customer_name, segment FROM clean_lines WHERE customer_id IS NOT NULL)
SELECT * FROM source
UNION ALL
SELECT customer_id, customer_name, segment FROM customer_dim WHERE customer_id NOT IN (SELECT customer_id FROM source)
""")

LOAD_FACT_SALES_SQL = over_star(f"SELECT {FACT_SELECT} FROM clean_lines")
LOAD_STAR_SCHEMA_SQL = over_star(f"SELECT {FACT_SELECT} FROM fact")
QUARANTINED_LINES_SQL = over_star("SELECT row_id, order_id, rules FROM quarantine")
WRITE_CLUSTERED_FACT_SQL = over_star(f"SELECT {FACT_SELECT}, CAST(year(order_date) AS INTEGER) AS order_year FROM fact")
WRITE_STAGING_SQL = f"SELECT {STAGING_SELECT} FROM order_lines"
BUILD_ANALYSIS_FRAME_SQL = over_star("SELECT * FROM frame")

# ----------------------------------------------------------------- quality

CHECK_PRIMARY_KEY_SQL = """
SELECT row_id, count(*) AS n FROM order_lines GROUP BY row_id HAVING row_id IS NULL OR count(*) > 1
"""

_REQUIRED = ["row_id", "order_id", "order_date", "ship_date", "ship_mode", "sales", "quantity", "discount", "profit",
             "customer_name", "segment", "city", "state", "country", "region", "product_name", "category",
             "sub_category"]

CHECK_NOT_NULL_SQL = over_star(
    "\n UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS n FROM clean_lines"
        for c in _REQUIRED
    )
)

CHECK_RANGES_SQL = over_star("""
SELECT 'sales_non_negative' AS rule, CAST(count(*) FILTER (WHERE sales < 0) AS BIGINT) AS n FROM clean_lines
UNION ALL SELECT 'quantity_positive', CAST(count(*) FILTER (WHERE quantity <= 0) AS BIGINT) FROM clean_lines
UNION ALL SELECT 'discount_fraction', CAST(count(*) FILTER (WHERE discount < 0 OR discount > 1) AS BIGINT)
FROM clean_lines
""")

CHECK_FOREIGN_KEYS_SQL = over_star("""
SELECT 'customer_id' AS column_name, customer_id AS key_value, count(*) AS n FROM clean_lines
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customer_dim) GROUP BY customer_id
UNION ALL
SELECT 'postal_code', CAST(postal_code AS VARCHAR), count(*) FROM clean_lines
WHERE postal_code IS NOT NULL AND postal_code NOT IN (SELECT postal_code FROM location_dim) GROUP BY postal_code
UNION ALL
SELECT 'product_id', product_id, count(*) FROM clean_lines
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_dim) GROUP BY product_id
""")

_TEXT_LIMITS = {"order_id": 50, "ship_mode": 50, "customer_id": 50, "customer_name": 150, "segment": 50,
                "country": 100, "city": 100, "state": 100, "region": 50, "product_id": 50, "category": 100,
                "sub_category": 100, "product_name": 255}

CHECK_TYPE_LIMITS_SQL = "\nUNION ALL ".join(
    [f"SELECT '{c}' AS column_name, CAST({n} AS BIGINT) AS limit_value, "
     f"CAST(count(*) FILTER (WHERE length({c}) > {n}) AS BIGINT) AS n FROM order_lines"
     for c, n in _TEXT_LIMITS.items()]
    + [f"SELECT '{c}', CAST({b} AS BIGINT), CAST(count(*) FILTER (WHERE abs({c}) >= {b}) AS BIGINT) FROM order_lines"
       for c, b in {"sales": 100000000, "profit": 100000000, "discount": 1000}.items()]
)

PROFILE_TABLE_SQL = """
WITH cols AS (
  SELECT column_name, CAST(ordinal_position AS INTEGER) AS position, lower(data_type) AS data_type
  FROM (SELECT column_name, row_number() OVER () AS ordinal_position, column_type AS data_type
        FROM (DESCRIBE SELECT * FROM order_lines))
),
nn AS (UNPIVOT (SELECT count(row_id) AS row_id, count(order_id) AS order_id, count(year) AS year,
  count(order_date) AS order_date, count(ship_date) AS ship_date, count(ship_mode) AS ship_mode,
  count(customer_id) AS customer_id, count(customer_name) AS customer_name, count(segment) AS segment,
  count(country) AS country, count(city) AS city, count(state) AS state, count(postal_code) AS postal_code,
  count(region) AS region, count(product_id) AS product_id, count(category) AS category,
  count(sub_category) AS sub_category, count(product_name) AS product_name, count(sales) AS sales,
  count(quantity) AS quantity, count(discount) AS discount, count(profit) AS profit FROM order_lines)
  ON COLUMNS(*) INTO NAME column_name VALUE non_null)
SELECT c.column_name, c.position,
       CASE c.data_type WHEN 'varchar' THEN 'string' WHEN 'integer' THEN 'int' ELSE c.data_type END AS data_type,
       CAST(nn.non_null AS BIGINT) AS non_null, (SELECT count(*) FROM order_lines) AS n_rows, 22 AS n_cols
FROM cols c JOIN nn USING (column_name)
"""

MISSING_VALUES_SQL = over_star("""
SELECT column_name, n_missing FROM (
  UNPIVOT (SELECT
    count(*) FILTER (WHERE row_id IS NULL) AS row_id, count(*) FILTER (WHERE order_id IS NULL) AS order_id,
    count(*) FILTER (WHERE order_date IS NULL) AS order_date, count(*) FILTER (WHERE ship_date IS NULL) AS ship_date,
    count(*) FILTER (WHERE ship_mode IS NULL) AS ship_mode, count(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
    count(*) FILTER (WHERE customer_name IS NULL) AS customer_name, count(*) FILTER (WHERE segment IS NULL) AS segment,
    count(*) FILTER (WHERE country IS NULL) AS country, count(*) FILTER (WHERE city IS NULL) AS city,
    count(*) FILTER (WHERE state IS NULL) AS state, count(*) FILTER (WHERE postal_code IS NULL) AS postal_code,
    count(*) FILTER (WHERE region IS NULL) AS region, count(*) FILTER (WHERE product_id IS NULL) AS product_id,
    count(*) FILTER (WHERE category IS NULL) AS category, count(*) FILTER (WHERE sub_category IS NULL) AS sub_category,
    count(*) FILTER (WHERE product_name IS NULL) AS product_name, count(*) FILTER (WHERE sales IS NULL) AS sales,
    count(*) FILTER (WHERE quantity IS NULL) AS quantity, count(*) FILTER (WHERE discount IS NULL) AS discount,
    count(*) FILTER (WHERE profit IS NULL) AS profit,
    count(*) FILTER (WHERE shipping_days IS NULL) AS shipping_days,
    count(*) FILTER (WHERE profit_margin IS NULL OR isnan(profit_margin)) AS profit_margin
  FROM frame) ON COLUMNS(*) INTO NAME column_name VALUE n_missing)
WHERE n_missing > 0
""")

STAGING_QUALITY_REPORT_SQL = over_star("""
SELECT 'pk_row_id' AS rule, CAST(coalesce(sum(n), 0) AS BIGINT) AS n FROM (
  SELECT row_id, count(*) AS n FROM clean_lines GROUP BY row_id HAVING row_id IS NULL OR count(*) > 1)
UNION ALL SELECT 'not_null_row_id', count(*) FILTER (WHERE row_id IS NULL) FROM clean_lines
UNION ALL SELECT 'not_null_order_id', count(*) FILTER (WHERE order_id IS NULL) FROM clean_lines
UNION ALL SELECT 'not_null_order_date', count(*) FILTER (WHERE order_date IS NULL) FROM clean_lines
UNION ALL SELECT 'not_null_ship_date', count(*) FILTER (WHERE ship_date IS NULL) FROM clean_lines
UNION ALL SELECT 'not_null_ship_mode', count(*) FILTER (WHERE ship_mode IS NULL) FROM clean_lines
UNION ALL SELECT 'not_null_sales', count(*) FILTER (WHERE sales IS NULL) FROM clean_lines
UNION ALL SELECT 'not_null_quantity', count(*) FILTER (WHERE quantity IS NULL) FROM clean_lines
UNION ALL SELECT 'not_null_discount', count(*) FILTER (WHERE discount IS NULL) FROM clean_lines
UNION ALL SELECT 'not_null_profit', count(*) FILTER (WHERE profit IS NULL) FROM clean_lines
UNION ALL SELECT 'range_sales', count(*) FILTER (WHERE sales < 0) FROM clean_lines
UNION ALL SELECT 'range_quantity', count(*) FILTER (WHERE quantity <= 0) FROM clean_lines
UNION ALL SELECT 'range_discount', count(*) FILTER (WHERE discount < 0 OR discount > 1) FROM clean_lines
UNION ALL SELECT 'fk_customer_id', count(*) FROM clean_lines
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customers)
UNION ALL SELECT 'fk_postal_code', count(*) FROM clean_lines
  WHERE postal_code IS NOT NULL AND postal_code NOT IN (SELECT postal_code FROM dim_locations)
UNION ALL SELECT 'fk_product_id', count(*) FROM clean_lines
  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_products)
""")

# ----------------------------------------------------------------- reports

_MARGIN_PCT = "CAST(round(100 * total_profit / NULLIF(total_sales, 0), 2) AS DECIMAL(10,2))"

CATEGORY_REPORT_SQL = over_star(f"""
SELECT category, total_sales, total_profit, {_MARGIN_PCT} AS profit_margin_pct, total_orders FROM (
  SELECT p.category, CAST(sum(f.sales) AS DECIMAL(22,4)) AS total_sales,
         CAST(sum(f.profit) AS DECIMAL(22,4)) AS total_profit, count(DISTINCT f.order_id) AS total_orders
  FROM fact f JOIN dim_products p ON f.product_id = p.product_id GROUP BY p.category)
ORDER BY total_sales DESC NULLS LAST, category ASC NULLS FIRST
""")

CATEGORY_VERIFICATION_SQL = over_star(f"""
SELECT category, total_rows, total_sales, total_profit, {_MARGIN_PCT} AS profit_margin_pct FROM (
  SELECT p.category, count(f.row_id) AS total_rows, CAST(sum(f.sales) AS DECIMAL(22,4)) AS total_sales,
         CAST(sum(f.profit) AS DECIMAL(22,4)) AS total_profit
  FROM fact f JOIN dim_products p ON f.product_id = p.product_id GROUP BY p.category)
ORDER BY total_sales DESC NULLS LAST, category ASC NULLS FIRST
""")


def _sums_by(key: str) -> str:
    return (f"SELECT {key}, CAST(coalesce(sum(sales), 0) AS DECIMAL(22,4)) AS sales, "
            f"CAST(coalesce(sum(profit), 0) AS DECIMAL(22,4)) AS profit FROM frame WHERE {key} IS NOT NULL "
            f"GROUP BY {key}")


CATEGORY_SUMMARY_SQL = over_star(f"""
SELECT category, sales, profit,
       CASE WHEN sales = 0 THEN NULL ELSE CAST(profit AS DOUBLE) / CAST(sales AS DOUBLE) * 100 END
         AS profit_margin_pct
FROM ({_sums_by('category')}) ORDER BY category
""")

MELT_METRICS_SQL = over_star(f"""
SELECT category, 'Sales' AS metric, sales AS amount FROM ({_sums_by('category')})
UNION ALL SELECT category, 'Profit', profit FROM ({_sums_by('category')})
""")

SUBCATEGORY_SUMMARY_SQL = over_star(f"{_sums_by('sub_category')} ORDER BY sales DESC, sub_category")
STATE_SUMMARY_SQL = over_star(_sums_by("state"))

MONTHLY_TREND_SQL = over_star("""
, months AS (
  SELECT CAST(m AS DATE) AS month FROM (SELECT min(date_trunc('month', order_date)) AS lo,
    max(date_trunc('month', order_date)) AS hi FROM frame), generate_series(lo, hi, INTERVAL 1 MONTH) g(m)
),
sums AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, sum(sales) AS sales, sum(profit) AS profit
         FROM frame WHERE order_date IS NOT NULL GROUP BY 1)
SELECT last_day(m.month) AS month_end, CAST(coalesce(s.sales, 0) AS DECIMAL(22,4)) AS sales,
       CAST(coalesce(s.profit, 0) AS DECIMAL(22,4)) AS profit
FROM months m LEFT JOIN sums s ON m.month = s.month ORDER BY month_end
""")

TOP_PRODUCTS_SQL = over_star(f"""
SELECT CAST(row_number() OVER (ORDER BY sales DESC, product_name) AS INTEGER) AS rank, product_name, sales, profit
FROM ({_sums_by('product_name')}) ORDER BY sales DESC, product_name LIMIT 10
""")

TOP_STATES_SQL = over_star(f"""
SELECT CAST(row_number() OVER (ORDER BY sales DESC, state) AS INTEGER) AS rank, state, sales, profit
FROM ({_sums_by('state')}) ORDER BY sales DESC, state LIMIT 10
""")

BOTTOM_STATES_SQL = over_star(f"""
SELECT CAST(row_number() OVER (ORDER BY profit ASC, state) AS INTEGER) AS rank, state, sales, profit
FROM ({_sums_by('state')}) ORDER BY profit ASC, state LIMIT 5
""")

DISCOUNT_IMPACT_SQL = over_star("""
, banded AS (
  SELECT CASE WHEN discount < 0.20 THEN 'below' WHEN discount = 0.20 THEN 'at' ELSE 'above' END AS band, *
  FROM frame WHERE discount IS NOT NULL
),
bands AS (SELECT * FROM (VALUES ('below'), ('at'), ('above')) t(band)),
agg AS (SELECT band, count(*) AS n_lines, sum(sales) AS sales, sum(profit) AS profit,
               count(*) FILTER (WHERE profit < 0) AS losses FROM banded GROUP BY band)
SELECT b.band, CAST(coalesce(a.n_lines, 0) AS BIGINT) AS n_lines,
       CAST(coalesce(a.sales, 0) AS DECIMAL(22,4)) AS sales, CAST(coalesce(a.profit, 0) AS DECIMAL(22,4)) AS profit,
       CASE WHEN coalesce(a.sales, 0) = 0 THEN NULL ELSE CAST(a.profit AS DOUBLE) / CAST(a.sales AS DOUBLE) END
         AS margin,
       CASE WHEN coalesce(a.n_lines, 0) = 0 THEN NULL ELSE a.losses / a.n_lines END AS loss_share
FROM bands b LEFT JOIN agg a ON a.band = b.band
""")

LOSS_MAKERS_SQL = over_star("""
SELECT * FROM (
  SELECT 'sub_category' AS group_type, sub_category AS group_value, CAST(sum(sales) AS DECIMAL(22,4)) AS sales,
         CAST(sum(profit) AS DECIMAL(22,4)) AS profit, avg(CAST(discount AS DOUBLE)) AS avg_discount
  FROM frame WHERE sub_category IS NOT NULL GROUP BY sub_category HAVING sum(profit) < 0
  UNION ALL
  SELECT 'state', state, CAST(sum(sales) AS DECIMAL(22,4)), CAST(sum(profit) AS DECIMAL(22,4)),
         avg(CAST(discount AS DOUBLE))
  FROM frame WHERE state IS NOT NULL GROUP BY state HAVING sum(profit) < 0
) ORDER BY profit, group_type, group_value
""")

SEASONALITY_SHARE_SQL = over_star("""
SELECT CAST(year(order_date) AS INTEGER) AS year,
       CAST(coalesce(sum(sales) FILTER (WHERE month(order_date) IN (11, 12)), 0) AS DECIMAL(22,4)) AS season_sales,
       CAST(coalesce(sum(sales), 0) AS DECIMAL(22,4)) AS sales,
       CASE WHEN coalesce(sum(sales), 0) = 0 THEN NULL ELSE
         CAST(coalesce(sum(sales) FILTER (WHERE month(order_date) IN (11, 12)), 0) AS DOUBLE)
         / CAST(sum(sales) AS DOUBLE) END AS share
FROM frame WHERE order_date IS NOT NULL GROUP BY 1
""")

SHIP_MODE_SUMMARY_SQL = over_star("""
SELECT ship_mode, count(DISTINCT order_id) AS n_orders,
       count(DISTINCT order_id) / (SELECT count(DISTINCT order_id) FROM frame) AS order_share,
       avg(shipping_days) AS avg_shipping_days,
       CAST(sum(sales) AS DOUBLE) / count(DISTINCT order_id) AS aov
FROM frame GROUP BY ship_mode
""")

SEGMENT_SUMMARY_SQL = over_star("""
SELECT segment, CAST(coalesce(sum(sales), 0) AS DECIMAL(22,4)) AS sales,
       CAST(sum(sales) AS DOUBLE) / (SELECT CAST(sum(sales) AS DOUBLE) FROM frame) AS sales_share,
       count(DISTINCT order_id) AS n_orders,
       CAST(sum(sales) AS DOUBLE) / count(DISTINCT order_id) AS aov
FROM frame GROUP BY segment
""")

QUANTITY_SUMMARY_SQL = over_star("""
SELECT quantile_cont(CAST(quantity AS DOUBLE), 0.5) AS median_qty, avg(CAST(quantity AS DOUBLE)) AS mean_qty,
       count(*) FILTER (WHERE quantity > 5) / count(*) AS share_above
FROM frame WHERE quantity IS NOT NULL
""")

EXECUTIVE_INSIGHTS_SQL = over_star("""
SELECT 1 AS insight, NULL::VARCHAR AS subject, (SELECT corr(CAST(profit AS DOUBLE), CAST(discount AS DOUBLE)) FROM frame) AS value
UNION ALL
(SELECT 2, category, CAST(sum(profit) AS DOUBLE) / CAST(sum(sales) AS DOUBLE) AS m FROM frame WHERE category IS NOT NULL
 GROUP BY category HAVING sum(sales) <> 0 ORDER BY m, category LIMIT 1)
UNION ALL
(SELECT 3, category, sum(profit) AS p FROM frame WHERE category IS NOT NULL GROUP BY category ORDER BY p DESC, category LIMIT 1)
UNION ALL
(SELECT 4, sub_category, sum(profit) AS p FROM frame WHERE sub_category IS NOT NULL GROUP BY sub_category
 ORDER BY p, sub_category LIMIT 1)
UNION ALL
SELECT 5, NULL, CAST(sum(sales) FILTER (WHERE month(order_date) >= 11) AS DOUBLE) / CAST(sum(sales) AS DOUBLE) FROM frame
UNION ALL
(SELECT 6, state, sum(sales) AS s FROM frame WHERE state IS NOT NULL GROUP BY state ORDER BY s DESC, state LIMIT 1)
UNION ALL
(SELECT 7, state, sum(profit) AS p FROM frame WHERE state IS NOT NULL GROUP BY state ORDER BY p, state LIMIT 1)
UNION ALL
(SELECT 8, ship_mode, count(DISTINCT order_id) / (SELECT count(DISTINCT order_id) FROM frame) AS share FROM frame
 GROUP BY ship_mode ORDER BY share DESC, ship_mode LIMIT 1)
UNION ALL
(SELECT 9, segment, CAST(sum(sales) AS DOUBLE) / (SELECT CAST(sum(sales) AS DOUBLE) FROM frame) AS share FROM frame
 WHERE segment IS NOT NULL GROUP BY segment ORDER BY share DESC, segment LIMIT 1)
UNION ALL
SELECT 10, NULL, quantile_cont(CAST(quantity AS DOUBLE), 0.5) FROM frame
""")

SHIP_MODE_RETENTION_SQL = over_star("""
, firsts AS (
  SELECT customer_id, order_id, order_date, ship_mode FROM frame
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_date, row_id) = 1
),
customers AS (
  SELECT c.ship_mode,
         EXISTS (SELECT 1 FROM frame f WHERE f.customer_id = c.customer_id AND f.order_id <> c.order_id
                 AND f.order_date > c.order_date) AS returned,
         (SELECT sum(sales) FROM frame f WHERE f.customer_id = c.customer_id AND f.order_id = c.order_id) AS sales
  FROM firsts c
)
SELECT ship_mode, count(*) AS n_customers, count(*) FILTER (WHERE returned) AS n_returned,
       count(*) FILTER (WHERE returned) / count(*) AS return_rate, avg(CAST(sales AS DOUBLE)) AS avg_first_order
FROM customers GROUP BY ship_mode
""")

# ---------------------------------------------------------------- measures

TOTAL_SALES_BY_REGION_SQL = over_star(
    "SELECT region, CAST(sum(sales) AS DECIMAL(22,4)) AS total_sales FROM frame GROUP BY region")
TOTAL_PROFIT_BY_CATEGORY_SQL = over_star(
    "SELECT category, CAST(sum(profit) AS DECIMAL(22,4)) AS total_profit FROM frame GROUP BY category")
TOTAL_ORDERS_BY_SEGMENT_SQL = over_star(
    "SELECT segment, count(DISTINCT order_id) AS total_orders FROM frame GROUP BY segment")
MARGIN_RATIO_BY_SUBCATEGORY_SQL = over_star("""
SELECT sub_category, coalesce(CAST(sum(profit) AS DOUBLE) / NULLIF(CAST(sum(sales) AS DOUBLE), 0), 0)
  AS profit_margin_ratio FROM frame GROUP BY sub_category
""")
ORDER_VALUE_BY_SEGMENT_SQL = over_star("""
SELECT segment, coalesce(CAST(sum(sales) AS DOUBLE) / NULLIF(count(DISTINCT order_id), 0), 0)
  AS average_order_value FROM frame GROUP BY segment
""")

EXECUTIVE_KPI_CARDS_SQL = over_star("""
SELECT CAST(sum(sales) AS DECIMAL(22,4)) AS total_sales, CAST(sum(profit) AS DECIMAL(22,4)) AS total_profit,
       count(DISTINCT order_id) AS total_orders,
       coalesce(CAST(sum(profit) AS DOUBLE) / NULLIF(CAST(sum(sales) AS DOUBLE), 0), 0) AS profit_margin_ratio,
       coalesce(CAST(sum(sales) AS DOUBLE) / NULLIF(count(DISTINCT order_id), 0), 0) AS average_order_value
FROM frame
""")

DASHBOARD_SLICE_MEASURES_SQL = over_star("""
SELECT region, category, CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(sum(sales) AS DECIMAL(22,4)) AS total_sales, CAST(sum(profit) AS DECIMAL(22,4)) AS total_profit,
       count(DISTINCT order_id) AS total_orders,
       coalesce(CAST(sum(profit) AS DOUBLE) / NULLIF(CAST(sum(sales) AS DOUBLE), 0), 0) AS profit_margin_ratio,
       coalesce(CAST(sum(sales) AS DOUBLE) / NULLIF(count(DISTINCT order_id), 0), 0) AS average_order_value
FROM frame GROUP BY region, category, year(order_date)
""")

DAILY_SALES_YTD_SQL = over_star("""
, days AS (SELECT CAST(d AS DATE) AS order_date FROM (SELECT min(order_date) AS lo, max(order_date) AS hi FROM frame),
           generate_series(lo, hi, INTERVAL 1 DAY) g(d)),
daily AS (SELECT order_date, sum(sales) AS sales FROM frame WHERE order_date IS NOT NULL GROUP BY order_date)
SELECT d.order_date, CAST(sum(coalesce(s.sales, 0)) OVER (PARTITION BY year(d.order_date) ORDER BY d.order_date
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,4)) AS sales_ytd
FROM days d LEFT JOIN daily s ON d.order_date = s.order_date
""")

_MONTH_SPINE = """
, months AS (
  SELECT CAST(m AS DATE) AS month FROM (SELECT min(date_trunc('month', order_date)) AS lo,
    max(date_trunc('month', order_date)) AS hi FROM frame), generate_series(lo, hi, INTERVAL 1 MONTH) g(m)
)"""

PREVIOUS_MONTH_BY_REGION_SQL = over_star(_MONTH_SPINE + """,
sums AS (SELECT region, CAST(date_trunc('month', order_date) AS DATE) AS month, sum(sales) AS sales FROM frame
         WHERE region IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL),
grid AS (SELECT r.region, m.month FROM (SELECT DISTINCT region FROM sums) r, months m)
SELECT g.region, last_day(g.month) AS month_end,
       CAST(lag(s.sales) OVER (PARTITION BY g.region ORDER BY g.month) AS DECIMAL(22,4)) AS sales_previous_month
FROM grid g LEFT JOIN sums s ON s.region = g.region AND s.month = g.month
""")

SALES_GROWTH_MOM_SQL = over_star(_MONTH_SPINE + """,
sums AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, sum(sales) AS sales FROM frame
         WHERE order_date IS NOT NULL GROUP BY ALL),
m AS (SELECT m.month, s.sales, lag(s.sales) OVER (ORDER BY m.month) AS prev
      FROM months m LEFT JOIN sums s ON s.month = m.month)
SELECT last_day(month) AS month_end, CAST(sales AS DECIMAL(22,4)) AS sales,
       CAST(prev AS DECIMAL(22,4)) AS sales_previous_month,
       coalesce((CAST(coalesce(sales, 0) AS DOUBLE) - CAST(prev AS DOUBLE)) / NULLIF(CAST(prev AS DOUBLE), 0), 0)
         AS sales_growth_mom
FROM m
""")

MONTHLY_KPI_DASHBOARD_SQL = over_star(_MONTH_SPINE + """,
sums AS (SELECT category, CAST(date_trunc('month', order_date) AS DATE) AS month, sum(sales) AS sales FROM frame
         WHERE category IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL),
grid AS (SELECT c.category, m.month FROM (SELECT DISTINCT category FROM sums) c, months m),
k AS (SELECT g.category, g.month, s.sales,
             sum(coalesce(s.sales, 0)) OVER (PARTITION BY g.category, year(g.month) ORDER BY g.month
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd,
             lag(s.sales) OVER (PARTITION BY g.category ORDER BY g.month) AS prev
      FROM grid g LEFT JOIN sums s ON s.category = g.category AND s.month = g.month)
SELECT category, last_day(month) AS month_end, CAST(sales AS DECIMAL(22,4)) AS sales,
       CAST(ytd AS DECIMAL(22,4)) AS sales_ytd, CAST(prev AS DECIMAL(22,4)) AS sales_previous_month,
       coalesce((CAST(coalesce(sales, 0) AS DOUBLE) - CAST(prev AS DOUBLE)) / NULLIF(CAST(prev AS DOUBLE), 0), 0)
         AS sales_growth_mom
FROM k
""")

# -------------------------------------------------------------- statistics

_CORR_COLS = ["sales", "quantity", "discount", "profit", "shipping_days", "profit_margin"]

CORRELATION_MATRIX_SQL = over_star(
    ", vals AS (SELECT " + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _CORR_COLS) + " FROM frame)\n"
    + "\nUNION ALL ".join(
        f"SELECT '{x}' AS col_x, '{y}' AS col_y, CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 "
        f"AND regr_syy({y}, {x}) > 0 THEN "
        + ("1.0" if x == y else f"greatest(-1.0, least(1.0, regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * "
                                f"regr_syy({y}, {x}))))")
        + " END AS corr FROM vals"
        for x in _CORR_COLS for y in _CORR_COLS
    )
)


def _box_sql(c: str) -> str:
    return f"""SELECT '{c}' AS column_name, s.lo AS min, s.q[1] AS q1, s.q[2] AS median, s.q[3] AS q3, s.hi AS max,
  (SELECT min(v) FROM vals_{c} WHERE v >= s.q[1] - 1.5 * (s.q[3] - s.q[1])) AS whisker_lo,
  (SELECT max(v) FROM vals_{c} WHERE v <= s.q[3] + 1.5 * (s.q[3] - s.q[1])) AS whisker_hi,
  (SELECT count(*) FROM vals_{c} WHERE v < s.q[1] - 1.5 * (s.q[3] - s.q[1]) OR v > s.q[3] + 1.5 * (s.q[3] - s.q[1]))
    AS n_outliers
FROM (SELECT min(v) AS lo, max(v) AS hi, quantile_cont(v, [0.25, 0.5, 0.75]) AS q FROM vals_{c}) s"""


BOXPLOT_STATS_SQL = over_star(
    "".join(f", vals_{c} AS (SELECT CAST({c} AS DOUBLE) AS v FROM frame WHERE {c} IS NOT NULL)\n"
            for c in ("sales", "profit", "discount"))
    + "\nUNION ALL ".join(_box_sql(c) for c in ("sales", "profit", "discount"))
)

OUTLIER_ROWS_SQL = over_star("""
, q AS (SELECT quantile_cont(CAST(sales AS DOUBLE), [0.25, 0.75]) AS q FROM frame WHERE sales IS NOT NULL)
SELECT row_id, CAST(sales AS DOUBLE) AS value,
       CASE WHEN CAST(sales AS DOUBLE) < q[1] - 1.5 * (q[2] - q[1]) THEN 'low' ELSE 'high' END AS side
FROM frame, q
WHERE CAST(sales AS DOUBLE) < q[1] - 1.5 * (q[2] - q[1]) OR CAST(sales AS DOUBLE) > q[2] + 1.5 * (q[2] - q[1])
""")

SHIP_DELAY_OUTLIERS_SQL = over_later_star("""
, q AS (SELECT ship_mode, quantile_cont(CAST(shipping_days AS DOUBLE), [0.25, 0.75]) AS q FROM frame GROUP BY ship_mode),
fences AS (SELECT ship_mode, q[1] - 1.5 * (q[2] - q[1]) AS lower_fence, q[2] + 1.5 * (q[2] - q[1]) AS upper_fence FROM q)
SELECT row_id, order_id, ship_mode, shipping_days, lower_fence, upper_fence,
       CASE WHEN shipping_days > upper_fence THEN 'high' ELSE 'low' END AS side
FROM frame JOIN fences USING (ship_mode) WHERE shipping_days > upper_fence OR shipping_days < lower_fence
""")

HISTOGRAM_SQL = over_star("""
, vals AS (SELECT 'sales' AS column_name, CAST(sales AS DOUBLE) AS v FROM frame WHERE sales IS NOT NULL
           UNION ALL SELECT 'profit', CAST(profit AS DOUBLE) FROM frame WHERE profit IS NOT NULL),
r AS (SELECT column_name, CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM vals GROUP BY column_name),
bins AS (SELECT r.column_name, CAST(b AS INTEGER) AS bin, r.lo + b * ((r.hi - r.lo) / 50) AS lo,
                CASE WHEN b = 49 THEN r.hi ELSE r.lo + (b + 1) * ((r.hi - r.lo) / 50) END AS hi
         FROM r, range(50) t(b))
SELECT b.column_name, b.bin, b.lo, b.hi,
       (SELECT count(*) FROM vals v WHERE v.column_name = b.column_name AND v.v >= b.lo
          AND (v.v < b.hi OR (b.bin = 49 AND v.v <= b.hi))) AS n
FROM bins b
""")

SCATTER_POINTS_SQL = over_star("""
SELECT 'sales_profit' AS pair, row_id, CAST(sales AS DOUBLE) AS x, CAST(profit AS DOUBLE) AS y, category AS hue,
       profit < 0 AS is_loss FROM frame WHERE sales IS NOT NULL AND profit IS NOT NULL
UNION ALL
SELECT 'discount_profit', row_id, CAST(discount AS DOUBLE), CAST(profit AS DOUBLE), category, profit < 0
FROM frame WHERE discount IS NOT NULL AND profit IS NOT NULL
""")

# ------------------------------------------------------------ CSV exports

_FIELD_RE = '("(?:[^"]|"")*"|[^,"]*)'


def _unquote(f: str) -> str:
    return (f"nullif(CASE WHEN length({f}) >= 2 AND {f}[1] = '\"' AND {f}[-1] = '\"' "
            f"THEN replace({f}[2:-2], '\"\"', '\"') ELSE {f} END, '')")


def _whole(t: str, typ: str, strict: bool) -> str:
    pat = r"[+-]?[0-9]+(\.0*)?" if strict else r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"
    return (f"CASE WHEN regexp_full_match({t}, '{pat}') THEN "
            f"TRY_CAST(round(TRY_CAST({t} AS DECIMAL(38,10)), 0) AS {typ}) END")


def _money(t: str, p: int, s: int) -> str:
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN "
            f"TRY_CAST(round(TRY_CAST({t} AS DECIMAL(38,10)), {s}) AS DECIMAL({p},{s})) END")


def _date(t: str) -> str:
    return (f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({t} AS DATE) "
            f"WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN TRY_CAST("
            f"split_part({t}, '/', 3) || '-' || lpad(split_part({t}, '/', 1), 2, '0') || '-' || "
            f"lpad(split_part({t}, '/', 2), 2, '0') AS DATE) END")


_STAGING_TYPES = [("row_id", "BIGINT"), ("order_id", None), ("year", "INTEGER"), ("order_date", "DATE"),
                  ("ship_date", "DATE"), ("ship_mode", None), ("customer_id", None), ("customer_name", None),
                  ("segment", None), ("country", None), ("city", None), ("state", None), ("postal_code", "INTEGER"),
                  ("region", None), ("product_id", None), ("category", None), ("sub_category", None),
                  ("product_name", None), ("sales", "M4"), ("quantity", "INTEGER"), ("discount", "M2"),
                  ("profit", "M4")]


def _typed(i: int, typ: str | None, strict: bool) -> str:
    t = f"f[{i}]"
    if typ is None:
        return t
    if typ == "DATE":
        return _date(t)
    if typ == "M4":
        return _money(t, 12, 4)
    if typ == "M2":
        return _money(t, 5, 2)
    return _whole(t, typ, strict)


def _export_fields_cte() -> str:
    return f"""
WITH split AS (
  SELECT file_name, line_no, line,
         regexp_full_match(line, '{_FIELD_RE}(,{_FIELD_RE})*') AS well_formed,
         list_transform(regexp_extract_all(',' || line, ',{_FIELD_RE}', 1), lambda x: {_unquote('x')}) AS f
  FROM export_lines WHERE line_no > 1
)"""


def _typed_lines(strict: bool) -> str:
    cols = ",\n  ".join(f"{_typed(i + 1, typ, strict)} AS {name}" for i, (name, typ) in enumerate(_STAGING_TYPES))
    errors = " + ".join(
        f"CAST(f[{i + 1}] IS NOT NULL AND ({_typed(i + 1, typ, strict)}) IS NULL AS INTEGER)"
        for i, (name, typ) in enumerate(_STAGING_TYPES) if typ is not None
    )
    return f"""{_export_fields_cte()},
typed AS (
  SELECT file_name, line_no, well_formed, len(f) AS n_fields,
  {cols},
  {errors} AS conform_errors
  FROM split
)"""


READ_CSV_TYPED_SQL = (_typed_lines(strict=True) + """
SELECT file_name, line_no, """ + ", ".join(n for n, _ in _STAGING_TYPES) + """
FROM typed WHERE well_formed AND n_fields = 22 AND conform_errors = 0
""")

CONFORM_SCHEMA_SQL = (_typed_lines(strict=False) + """
SELECT file_name, line_no, """ + ", ".join(n for n, _ in _STAGING_TYPES) + """, conform_errors
FROM typed WHERE n_fields = 22
""")

PARSE_DATES_SQL = (_export_fields_cte() + f"""
, d AS (SELECT file_name, line_no, f[4] AS order_date_text, f[5] AS ship_date_text FROM split)
SELECT file_name, line_no, order_date_text, ship_date_text, {_date('order_date_text')} AS order_date,
       {_date('ship_date_text')} AS ship_date,
       (order_date_text IS NOT NULL AND ({_date('order_date_text')}) IS NULL)
       OR (ship_date_text IS NOT NULL AND ({_date('ship_date_text')}) IS NULL) AS date_error
FROM d
""")

NORMALIZE_COLUMN_NAMES_SQL = f"""
WITH h AS (
  SELECT file_name,
         list_transform(regexp_extract_all(',' || line, ',{_FIELD_RE}', 1), lambda x: {_unquote('x')}) AS f
  FROM export_lines WHERE line_no = 1
),
cols AS (
  SELECT file_name, CAST(generate_subscripts(f, 1) AS INTEGER) AS position, unnest(f) AS header FROM h
),
named AS (
  SELECT file_name, position, header,
         regexp_replace(lower(trim(coalesce(header, ''))), '[ -]', '_', 'g') AS column_name FROM cols
)
SELECT * FROM named WHERE file_name NOT IN (
  SELECT file_name FROM named GROUP BY file_name, column_name HAVING count(*) > 1)
"""

# Partner files: the same splitting and typing, with each field put where its own file's header says.
_PARTNER_SPLIT = f"""
WITH heads AS (
  SELECT file_name, list_transform(regexp_extract_all(',' || line, ',{_FIELD_RE}', 1),
    lambda x: regexp_replace(lower(trim(coalesce({_unquote('x')}, ''))), '[ -]', '_', 'g')) AS names
  FROM partner_lines WHERE line_no = 1
),
cut AS (
  SELECT file_name, line_no, line,
         list_transform(regexp_extract_all(',' || line, ',{_FIELD_RE}', 1), lambda x: {_unquote('x')}) AS r
  FROM partner_lines WHERE line_no > 1
),
split AS (
  SELECT file_name, line_no, regexp_full_match(line, '{_FIELD_RE}(,{_FIELD_RE})*') AS well_formed,
         list_transform({[n for n, _ in _STAGING_TYPES]}, lambda c: r[list_position(names, c)]) AS f
  FROM cut JOIN heads USING (file_name)
  WHERE len(list_distinct(names)) = len(names) AND len(r) = len(names)
)"""

LOAD_PARTNER_FILES_SQL = (_typed_lines(strict=True).replace(_export_fields_cte(), _PARTNER_SPLIT) + """
SELECT file_name, line_no, """ + ", ".join(n for n, _ in _STAGING_TYPES) + """
FROM typed WHERE well_formed AND conform_errors = 0
""")

# The load over CSV staging rows with no earlier dimensions, then the report.
_CSV_LOAD_CTES = (
    STAR_LOAD_CTES.replace(
        "WITH\nraw_lines AS (",
        _typed_lines(strict=True).lstrip()
        + ",\ncsv_staging AS (SELECT " + ", ".join(n for n, _ in _STAGING_TYPES)
        + " FROM typed WHERE well_formed AND n_fields = 22 AND conform_errors = 0),\nraw_lines AS (",
    )
    .replace("FROM order_lines", "FROM csv_staging")
    .replace("FROM customer_dim c", "FROM (SELECT * FROM customer_dim WHERE false) c")
    .replace("FROM location_dim c", "FROM (SELECT * FROM location_dim WHERE false) c")
    .replace("FROM product_dim c", "FROM (SELECT * FROM product_dim WHERE false) c")
)

CSV_CATEGORY_REPORT_SQL = _CSV_LOAD_CTES + CATEGORY_REPORT_SQL[len(STAR_LOAD_CTES):]

# ------------------------------------------------------------- second load


_DIMENSIONS = {"customers": ("customer_dim", "customer_id", "customer_name, segment"),
               "locations": ("location_dim", "postal_code", "city, state, country, region"),
               "products": ("product_dim", "product_id", "product_name, category, sub_category")}


def _second_load(body: str) -> str:
    """A query over the next sheet's load into the first load's dimensions."""
    sql = over_later_star(body)
    for name, (table, _, _) in _DIMENSIONS.items():
        sql = sql.replace(f"FROM {table} c", f"FROM first_{name} c")
    return sql


RELOAD_STAR_SCHEMA_SQL = (
    "WITH " + ",\n".join(f"first_{name} AS ({over_star(f'SELECT * FROM dim_{name}')})" for name in _DIMENSIONS)
    + "".join(f",\nsecond_{name} AS ({_second_load(f'SELECT * FROM dim_{name}')})" for name in _DIMENSIONS)
    + f",\nloaded AS ({_second_load('SELECT customer_id, postal_code, product_id FROM clean_lines')})\n"
    + "\nUNION ALL\n".join(f"""SELECT '{name}' AS dimension, CAST({key} AS VARCHAR) AS key_value,
       CASE WHEN {key} NOT IN (SELECT {key} FROM first_{name}) THEN 'added'
            WHEN ({key}, {rest}) NOT IN (SELECT ({key}, {rest}) FROM first_{name}) THEN 'changed'
            WHEN {key} IN (SELECT {key} FROM loaded WHERE {key} IS NOT NULL) THEN 'unchanged'
            ELSE 'kept' END AS change
FROM second_{name}""" for name, (_, key, rest) in _DIMENSIONS.items())
)

# --------------------------------------------------------- further reports

CUSTOMER_ORDER_HISTORY_SQL = over_star("""
SELECT customer_id, arg_max(customer_name, row_id) AS customer_name, arg_max(segment, row_id) AS segment,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(DISTINCT order_id) AS n_orders, count(*) AS n_lines,
       CAST(coalesce(sum(sales), 0) AS DECIMAL(22,4)) AS sales, CAST(coalesce(sum(profit), 0) AS DECIMAL(22,4)) AS profit,
       CAST(coalesce(sum(sales), 0) AS DOUBLE) / NULLIF(count(DISTINCT order_id), 0) AS aov
FROM frame WHERE customer_id IS NOT NULL GROUP BY customer_id
""")

STATE_MONTHLY_TREND_SQL = over_star(_MONTH_SPINE + """,
sums AS (SELECT state, CAST(date_trunc('month', order_date) AS DATE) AS month, sum(sales) AS sales,
                sum(profit) AS profit
         FROM frame WHERE state IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL),
grid AS (SELECT s.state, m.month FROM (SELECT DISTINCT state FROM sums) s, months m)
SELECT g.state, last_day(g.month) AS month_end, CAST(coalesce(s.sales, 0) AS DECIMAL(22,4)) AS sales,
       CAST(coalesce(s.profit, 0) AS DECIMAL(22,4)) AS profit
FROM grid g LEFT JOIN sums s ON s.state = g.state AND s.month = g.month
""")

# ------------------------------------------------ later sheets and planning

_BOTH_FACTS = (f"WITH old_fact AS ({over_star('SELECT * FROM fact')}),\nnew_fact AS ({over_later_star('SELECT * FROM fact')})")

LINE_CHANGES_TO_MONTHS_SQL = _BOTH_FACTS + """,
restated AS (
  SELECT * FROM new_fact
  UNION ALL SELECT * FROM old_fact WHERE order_date < DATE '2023-07-01' AND row_id NOT IN (SELECT row_id FROM new_fact)
),
dates AS (SELECT order_date FROM old_fact UNION ALL SELECT order_date FROM new_fact),
months AS (SELECT unnest(generate_series(date_trunc('month', min(order_date)), max(order_date), INTERVAL 1 MONTH))::DATE AS month FROM dates),
before AS (SELECT date_trunc('month', order_date) AS month, sum(sales) AS sales, sum(profit) AS profit,
                  count_if(row_id NOT IN (SELECT row_id FROM restated)) AS n FROM old_fact GROUP BY 1),
after AS (SELECT date_trunc('month', order_date) AS month, sum(sales) AS sales, sum(profit) AS profit,
                 count_if(row_id NOT IN (SELECT row_id FROM old_fact)) AS n FROM restated GROUP BY 1)
SELECT last_day(m.month) AS month_end, CAST(coalesce(b.sales, 0) AS DECIMAL(22,4)) AS sales_before, CAST(coalesce(a.sales, 0) AS DECIMAL(22,4)) AS sales_after,
       CAST(coalesce(b.profit, 0) AS DECIMAL(22,4)) AS profit_before, CAST(coalesce(a.profit, 0) AS DECIMAL(22,4)) AS profit_after,
       CAST(coalesce(a.n, 0) AS BIGINT) AS n_added, CAST(coalesce(b.n, 0) AS BIGINT) AS n_removed
FROM months m LEFT JOIN before b ON b.month = m.month LEFT JOIN after a ON a.month = m.month
"""

CUSTOMER_HISTORY_SQL = (
    "WITH " + ",\n".join(f"first_{name} AS ({over_star(f'SELECT * FROM dim_{name}')})" for name in _DIMENSIONS)
    + f",\nsecond_customers AS ({_second_load('SELECT * FROM dim_customers')}),\n"
    + f"lines AS ({over_later_star('SELECT * FROM fact')})" + """
SELECT l.row_id, l.order_id, l.order_date, l.customer_id,
       CASE WHEN f.customer_id IS NOT NULL AND l.order_date <= (SELECT max(order_date) FROM order_lines) THEN f.customer_name ELSE s.customer_name END AS customer_name,
       CASE WHEN f.customer_id IS NOT NULL AND l.order_date <= (SELECT max(order_date) FROM order_lines) THEN f.segment ELSE s.segment END AS segment,
       l.sales, l.profit
FROM lines l LEFT JOIN first_customers f ON f.customer_id = l.customer_id LEFT JOIN second_customers s ON s.customer_id = l.customer_id
""")

DISCOUNT_CAP_SAVINGS_SQL = over_star("""
SELECT state, sub_category, CAST(coalesce(sum(sales), 0) AS DECIMAL(22,4)) AS sales, CAST(coalesce(sum(profit), 0) AS DECIMAL(22,4)) AS profit,
       sum(CASE WHEN discount > 0.2 AND discount < 1 THEN CAST(sales AS DOUBLE) * 0.8 / (1 - CAST(discount AS DOUBLE)) ELSE CAST(sales AS DOUBLE) END) AS capped_sales,
       sum(CAST(profit AS DOUBLE) + CASE WHEN discount > 0.2 AND discount < 1 THEN CAST(sales AS DOUBLE) * (0.8 / (1 - CAST(discount AS DOUBLE)) - 1) ELSE 0 END)
         AS capped_profit,
       count_if(discount > 0.2 AND discount < 1) AS n_capped
FROM frame GROUP BY state, sub_category
""")

# Sets grow by one higher product at a time, each with the orders that contain it.
PRODUCTS_BOUGHT_TOGETHER_SQL = over_star("""
, bought AS (SELECT DISTINCT order_id, product_id FROM fact WHERE product_id IS NOT NULL),
total AS (SELECT count(DISTINCT order_id) AS n FROM fact),
single AS (SELECT product_id, list(order_id) AS orders, count(*) AS n FROM bought GROUP BY product_id HAVING count(*) >= 5),
sets AS (
  WITH RECURSIVE grown AS (
    SELECT [product_id] AS products, orders, n / (SELECT n FROM total) AS share FROM single
    UNION ALL
    SELECT list_append(g.products, s.product_id), list_intersect(g.orders, s.orders), g.share * s.n / (SELECT n FROM total)
    FROM grown g JOIN single s ON s.product_id > g.products[-1] AND len(list_intersect(g.orders, s.orders)) >= 5
  )
  SELECT * FROM grown
)
SELECT products, CAST(len(orders) AS BIGINT) AS n_orders, len(orders) / (SELECT n FROM total) / share AS lift FROM sets WHERE len(products) > 1
""")


def _channel(name: str, lines: str) -> str:
    """Counting lines of one channel, whose staging rows the query ``lines`` gives."""
    clean = STAR_LOAD_CTES.replace("FROM order_lines", f"FROM ({lines})")
    return clean + f"""
SELECT '{name}' AS channel, customer_id, order_id, sales FROM clean_lines
WHERE customer_id IS NOT NULL AND row_id IS NOT NULL AND order_id IS NOT NULL AND order_date IS NOT NULL AND ship_date IS NOT NULL AND ship_mode IS NOT NULL
  AND sales >= 0 AND quantity > 0 AND discount BETWEEN 0 AND 1
"""


CHANNEL_CUSTOMERS_SQL = (
    "WITH lines AS ((" + ")\nUNION ALL (".join(_channel(name, lines) for name, lines in (
        ("sheet", "SELECT * FROM order_lines"), ("store", READ_CSV_TYPED_SQL), ("partner", LOAD_PARTNER_FILES_SQL))) + """)),
customers AS (
  SELECT customer_id, concat_ws('+', CASE WHEN bool_or(channel = 'sheet') THEN 'sheet' END, CASE WHEN bool_or(channel = 'store') THEN 'store' END,
                                CASE WHEN bool_or(channel = 'partner') THEN 'partner' END) AS channels
  FROM lines GROUP BY customer_id
)
SELECT channels, count(DISTINCT customer_id) AS n_customers, count(DISTINCT (channel, order_id)) AS n_orders, CAST(sum(sales) AS DECIMAL(22,4)) AS sales,
       CAST(sum(sales) AS DOUBLE) / count(DISTINCT customer_id) AS sales_per_customer
FROM lines JOIN customers USING (customer_id) GROUP BY channels
""")
