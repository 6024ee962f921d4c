"""Reference SQL for the sales reports, for checking them with an independent engine.

Each constant is standard SQL (DuckDB dialect) over the raw input tables
registered as views under their table names.  They restate what each report
returns, step by step, without sharing code with the Spark implementation.
"""

# The cleaned sales: typed, one row per sale_id, earliest loaded_at first.
CLEANED_SALES_SQL = r"""
typed_sales AS (
  SELECT sale_id,
         CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}')
              THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date,
         date_id, product_id, store_id, quantity_sold,
         CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price,
         CASE WHEN isnan(discount) THEN NULL ELSE discount END AS discount,
         CASE WHEN isnan(sales_amount) THEN NULL ELSE sales_amount END AS sales_amount,
         promotion_flag, loaded_at
  FROM store_sales
),
cleaned_sales AS (
  SELECT * EXCLUDE (rn), sales_amount AS revenue, quantity_sold * unit_price AS gross_sales
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY sale_id
      ORDER BY loaded_at, date NULLS FIRST, date_id NULLS FIRST, product_id NULLS FIRST,
               store_id NULLS FIRST, quantity_sold NULLS FIRST, unit_price NULLS FIRST,
               discount NULLS FIRST, sales_amount NULLS FIRST, promotion_flag NULLS FIRST) AS rn
    FROM typed_sales)
  WHERE rn = 1
)"""

# Calendar 2024-01-01 .. 2027-12-31.
CALENDAR_SQL = r"""
calendar_days AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id, CAST(d AS DATE) AS date,
         year(d) AS year, month(d) AS month, monthname(d) AS month_name
  FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2028-01-01', INTERVAL 1 DAY) AS t(d)
)"""

PUBLISHED_SALES_SQL = CLEANED_SALES_SQL + "," + CALENDAR_SQL + r""",
published_sales AS (
  SELECT s.* FROM cleaned_sales s
  WHERE s.date_id IS NOT NULL AND s.product_id IS NOT NULL AND s.store_id IS NOT NULL
    AND s.date_id IN (SELECT date_id FROM calendar_days)
    AND s.product_id IN (SELECT product_id FROM products)
    AND s.store_id IN (SELECT store_id FROM stores)
)"""

MONTHLY_REVENUE_SQL = "WITH " + PUBLISHED_SALES_SQL + r"""
SELECT c.year, c.month_name, sum(s.revenue) AS revenue
FROM published_sales s JOIN calendar_days c ON s.date_id = c.date_id
GROUP BY c.year, c.month, c.month_name
ORDER BY c.year, c.month"""

REVENUE_BY_CATEGORY_SQL = "WITH " + PUBLISHED_SALES_SQL + r"""
SELECT p.category, round(sum(s.revenue), 2) AS revenue, CAST(sum(s.quantity_sold) AS BIGINT) AS units_sold
FROM published_sales s JOIN products p ON s.product_id = p.product_id
GROUP BY p.category
ORDER BY revenue DESC"""

REVENUE_BY_BRAND_SQL = "WITH " + PUBLISHED_SALES_SQL + r"""
SELECT p.brand, round(sum(s.revenue), 2) AS revenue
FROM published_sales s JOIN products p ON s.product_id = p.product_id
GROUP BY p.brand
ORDER BY revenue DESC"""

TOP_PRODUCTS_SQL = "WITH " + PUBLISHED_SALES_SQL + r""",
totals AS (
  SELECT p.product_name, CAST(sum(s.quantity_sold) AS BIGINT) AS units, round(sum(s.revenue), 2) AS revenue
  FROM published_sales s JOIN products p ON s.product_id = p.product_id
  GROUP BY p.product_name)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_name ASC NULLS LAST) AS INTEGER) AS rank,
       product_name, units, revenue
FROM totals ORDER BY rank LIMIT 10"""

BOTTOM_PRODUCTS_SQL = "WITH " + PUBLISHED_SALES_SQL + r""",
totals AS (
  SELECT p.product_name, CAST(sum(s.quantity_sold) AS BIGINT) AS units, round(sum(s.revenue), 2) AS revenue
  FROM published_sales s JOIN products p ON s.product_id = p.product_id
  GROUP BY p.product_name)
SELECT CAST(row_number() OVER (ORDER BY revenue ASC, product_name ASC NULLS LAST) AS INTEGER) AS rank,
       product_name, units, revenue
FROM totals ORDER BY rank LIMIT 10"""

AVERAGE_PRICE_SQL = "WITH " + PUBLISHED_SALES_SQL + r"""
SELECT round(avg(unit_price), 2) AS average_price FROM published_sales"""

PROMOTION_IMPACT_SQL = "WITH " + PUBLISHED_SALES_SQL + r"""
SELECT promotion_flag, count(*) AS transactions, round(sum(revenue), 2) AS revenue
FROM published_sales GROUP BY promotion_flag ORDER BY promotion_flag NULLS LAST"""

DAILY_REVENUE_SQL = "WITH " + PUBLISHED_SALES_SQL + r"""
SELECT c.date AS full_date, sum(s.revenue) AS revenue
FROM published_sales s JOIN calendar_days c ON s.date_id = c.date_id
GROUP BY c.date ORDER BY c.date"""

SALES_SUMMARY_SQL = "WITH " + PUBLISHED_SALES_SQL + r"""
SELECT sum(revenue) AS revenue, CAST(sum(quantity_sold) AS BIGINT) AS units,
       count(DISTINCT product_id) AS distinct_products, count(DISTINCT store_id) AS distinct_stores
FROM published_sales"""
