-- The star-schema load written as plain SQL common table expressions, over
-- the tables order_lines, customer_dim, location_dim and product_dim. It
-- defines raw_lines, clean_lines, dim_customers, dim_locations,
-- dim_products, fact, quarantine and frame (the wide analysis frame), and
-- serves as an independent statement of what the Spark jobs compute.
WITH
raw_lines AS (
  SELECT row_id, order_id, year, order_date, ship_date, ship_mode, customer_id, customer_name, segment,
         country, city, state, postal_code, region, product_id, category, sub_category, product_name,
         sales, quantity, discount, profit
  FROM order_lines
),
distinct_lines AS (SELECT DISTINCT * FROM raw_lines),
trimmed_lines AS (
  SELECT row_id, order_id, year, order_date, ship_date, ship_mode,
         trim(customer_id) AS customer_id, trim(customer_name) AS customer_name, segment,
         trim(country) AS country, trim(city) AS city, trim(state) AS state,
         coalesce(postal_code, 99999) AS postal_code, region, trim(product_id) AS product_id,
         CASE WHEN category IS NOT NULL THEN array_to_string(list_transform(
           regexp_extract_all(trim(category), '([\p{L}\p{N}]+|[^\p{L}\p{N}]+)'),
           lambda t: CASE WHEN regexp_matches(t, '^[\p{L}\p{N}]') THEN upper(t[1]) || lower(t[2:]) ELSE t END), '')
         END AS category,
         CASE WHEN sub_category IS NOT NULL THEN array_to_string(list_transform(
           regexp_extract_all(trim(sub_category), '([\p{L}\p{N}]+|[^\p{L}\p{N}]+)'),
           lambda t: CASE WHEN regexp_matches(t, '^[\p{L}\p{N}]') THEN upper(t[1]) || lower(t[2:]) ELSE t END), '')
         END AS sub_category,
         trim(product_name) AS product_name, sales, quantity, discount, profit
  FROM distinct_lines
),
lowest_ids AS (
  SELECT order_id, customer_id, product_id, sales, min(row_id) AS lowest_id
  FROM trimmed_lines
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL AND sales IS NOT NULL
  GROUP BY ALL
),
clean_lines AS (
  SELECT t.* FROM trimmed_lines t
  LEFT JOIN lowest_ids l
    ON t.order_id = l.order_id AND t.customer_id = l.customer_id AND t.product_id = l.product_id
   AND t.sales = l.sales
  WHERE l.lowest_id IS NULL OR t.row_id IS NULL OR t.row_id <= l.lowest_id
),
new_customers AS (
  SELECT customer_id, customer_name, segment FROM clean_lines WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_id DESC NULLS FIRST) = 1
),
dim_customers AS (
  SELECT * FROM new_customers
  UNION ALL
  SELECT customer_id, customer_name, segment FROM customer_dim c
  WHERE NOT EXISTS (SELECT 1 FROM new_customers n WHERE n.customer_id = c.customer_id)
),
new_locations AS (
  SELECT postal_code, city, state, country, region FROM clean_lines WHERE postal_code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY postal_code ORDER BY row_id DESC NULLS FIRST) = 1
),
dim_locations AS (
  SELECT * FROM new_locations
  UNION ALL
  SELECT postal_code, city, state, country, region FROM location_dim c
  WHERE NOT EXISTS (SELECT 1 FROM new_locations n WHERE n.postal_code = c.postal_code)
),
new_products AS (
  SELECT product_id, product_name, category, sub_category FROM clean_lines WHERE product_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY row_id DESC NULLS FIRST) = 1
),
dim_products AS (
  SELECT * FROM new_products
  UNION ALL
  SELECT product_id, product_name, category, sub_category FROM product_dim c
  WHERE NOT EXISTS (SELECT 1 FROM new_products n WHERE n.product_id = c.product_id)
),
ruled_lines AS (
  SELECT *, list_sort(list_filter([
      CASE WHEN row_id IS NULL THEN 'not_null_row_id' END,
      CASE WHEN order_id IS NULL THEN 'not_null_order_id' END,
      CASE WHEN order_date IS NULL THEN 'not_null_order_date' END,
      CASE WHEN ship_date IS NULL THEN 'not_null_ship_date' END,
      CASE WHEN ship_mode IS NULL THEN 'not_null_ship_mode' END,
      CASE WHEN sales IS NULL THEN 'not_null_sales' END,
      CASE WHEN quantity IS NULL THEN 'not_null_quantity' END,
      CASE WHEN discount IS NULL THEN 'not_null_discount' END,
      CASE WHEN profit IS NULL THEN 'not_null_profit' END,
      CASE WHEN sales < 0 THEN 'range_sales' END,
      CASE WHEN quantity <= 0 THEN 'range_quantity' END,
      CASE WHEN discount < 0 OR discount > 1 THEN 'range_discount' END
    ], lambda r: r IS NOT NULL)) AS rules
  FROM clean_lines
),
fact AS (
  SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, postal_code, product_id,
         sales, quantity, discount, profit
  FROM ruled_lines WHERE len(rules) = 0
),
quarantine AS (SELECT row_id, order_id, rules FROM ruled_lines WHERE len(rules) > 0),
frame AS (
  SELECT f.row_id, f.order_id, f.order_date, f.ship_date, f.ship_mode, f.customer_id,
         c.customer_name, c.segment, l.country, l.city, l.state, f.postal_code, l.region,
         f.product_id, p.category, p.sub_category, p.product_name, f.sales, f.quantity, f.discount, f.profit,
         CAST(f.ship_date - f.order_date AS INTEGER) AS shipping_days,
         CASE WHEN f.sales = 0 THEN NULL ELSE CAST(f.profit AS DOUBLE) / CAST(f.sales AS DOUBLE) END AS profit_margin
  FROM fact f
  JOIN dim_customers c ON f.customer_id = c.customer_id
  JOIN dim_locations l ON f.postal_code = l.postal_code
  JOIN dim_products p ON f.product_id = p.product_id
)
