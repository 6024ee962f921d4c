"""Reference SQL for cleaning, purchasing, supplier, shipment, lot and audit queries.

Standard SQL (DuckDB dialect) over the raw input tables registered as views
under their table names.  Each constant restates what one query returns, so
an independent engine can check the Spark jobs.
"""

from shelfline.plans.sales_reports_sql import CLEANED_SALES_SQL, PUBLISHED_SALES_SQL, SALES_SUMMARY_SQL


def _day(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
            f"THEN TRY_CAST({c} AS DATE) END")


def _num(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


CLEANED_ORDERS_SQL = f"""
typed_orders AS (
  SELECT po_id, {_day('order_date')} AS order_date, date_id, supplier_id, product_id, warehouse_id,
         ordered_quantity, received_quantity, {_num('unit_cost')} AS unit_cost, order_status, reorder_point,
         safety_stock, lead_time_days, {_day('expected_delivery_date')} AS expected_delivery_date
  FROM purchase_orders
),
cleaned_orders AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY po_id
      ORDER BY order_date NULLS LAST, date_id NULLS FIRST, supplier_id NULLS FIRST, product_id NULLS FIRST,
               warehouse_id NULLS FIRST, ordered_quantity NULLS FIRST, received_quantity NULLS FIRST,
               unit_cost NULLS FIRST, order_status NULLS FIRST, reorder_point NULLS FIRST,
               safety_stock NULLS FIRST, lead_time_days NULLS FIRST, expected_delivery_date NULLS FIRST) AS rn
    FROM typed_orders)
  WHERE rn = 1
)"""

REPAIRED_ORDERS_SQL = CLEANED_ORDERS_SQL + """,
clipped_orders AS (
  SELECT *, least(greatest(coalesce(received_quantity, 0), 0), ordered_quantity) AS clipped
  FROM cleaned_orders
  WHERE ordered_quantity > 0 AND unit_cost > 0 AND reorder_point >= 0 AND safety_stock >= 0
),
repaired_orders AS (
  SELECT po_id, order_date, supplier_id, product_id, warehouse_id, ordered_quantity,
         CAST(CASE WHEN order_status IN ('Pending', 'In Transit') THEN 0
                   WHEN order_status = 'Received' AND clipped = 0 THEN round_even(0.9 * ordered_quantity, 0)
                   ELSE clipped END AS BIGINT) AS received_quantity,
         unit_cost, order_status, reorder_point, safety_stock, lead_time_days, expected_delivery_date
  FROM clipped_orders
)"""

CLEANED_SHIPMENTS_SQL = f"""
cleaned_shipments AS (
  SELECT DISTINCT shipment_id, po_id, supplier_id, product_id, warehouse_id, store_id,
         {_day('shipment_date')} AS shipment_date, {_day('expected_delivery_date')} AS expected_delivery_date,
         {_day('actual_delivery_date')} AS actual_delivery_date, ordered_quantity, quantity_shipped, damage_units
  FROM shipments
)"""

CLEANED_LOTS_SQL = f"""
cleaned_lots AS (
  SELECT DISTINCT lot_id, shipment_id, po_id, product_id, warehouse_id, {_day('receipt_date')} AS receipt_date,
         {_day('expiry_date')} AS expiry_date, received_units, remaining_units, {_num('unit_cost')} AS unit_cost,
         shelf_life_days, {_day('analysis_date')} AS analysis_date
  FROM inventory_lots
)"""

CLEANED_STOCK_SQL = f"""
typed_stock AS (
  SELECT inventory_id, {_day('date')} AS date, date_id, product_id, warehouse_id, opening_stock, demand_units,
         received_units, sold_units, closing_stock, damaged_units, expired_units, stockout_units, stockout_flag
  FROM stock_levels
),
cleaned_stock AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY inventory_id
      ORDER BY date NULLS LAST, date_id NULLS FIRST, product_id NULLS FIRST, warehouse_id NULLS FIRST,
               opening_stock NULLS FIRST, demand_units NULLS FIRST, received_units NULLS FIRST,
               sold_units NULLS FIRST, closing_stock NULLS FIRST, damaged_units NULLS FIRST,
               expired_units NULLS FIRST, stockout_units NULLS FIRST, stockout_flag NULLS FIRST) AS rn
    FROM typed_stock)
  WHERE rn = 1
)"""

CLEAN_SALES_SQL = "WITH " + CLEANED_SALES_SQL + " SELECT * FROM cleaned_sales"

VALID_SALES_SQL = "WITH " + CLEANED_SALES_SQL + """
SELECT * EXCLUDE (revenue, gross_sales) FROM cleaned_sales
WHERE quantity_sold > 0 AND unit_price > 0 AND sales_amount > 0"""

CLEAN_PURCHASE_ORDERS_SQL = "WITH " + CLEANED_ORDERS_SQL + " SELECT * FROM cleaned_orders"

CLEAN_STOCK_LEVELS_SQL = "WITH " + CLEANED_STOCK_SQL + """
SELECT *, CASE WHEN demand_units > 0 THEN stockout_units / demand_units ELSE 0.0 END AS stockout_rate,
       closing_stock * 1.0 AS inventory_value
FROM cleaned_stock"""

CLEAN_SHIPMENTS_SQL = "WITH " + CLEANED_SHIPMENTS_SQL + """
SELECT *, CASE WHEN quantity_shipped > 0 THEN damage_units / quantity_shipped ELSE 0.0 END AS damage_rate
FROM cleaned_shipments"""

CLEAN_LOTS_SQL = "WITH " + CLEANED_LOTS_SQL + """
SELECT *, remaining_units * unit_cost AS inventory_value FROM cleaned_lots"""

PURCHASE_ORDER_REPAIR_SQL = "WITH " + REPAIRED_ORDERS_SQL + """
SELECT * FROM repaired_orders ORDER BY order_date NULLS LAST, po_id"""

PURCHASE_SUMMARY_SQL = "WITH " + REPAIRED_ORDERS_SQL + """
SELECT count(*) AS orders, CAST(sum(ordered_quantity) AS BIGINT) AS ordered_units,
       CAST(sum(received_quantity) AS BIGINT) AS received_units,
       sum(ordered_quantity * unit_cost) AS order_value,
       count(DISTINCT supplier_id) AS distinct_suppliers, count(DISTINCT product_id) AS distinct_products,
       count(DISTINCT warehouse_id) AS distinct_warehouses
FROM repaired_orders"""

ORDER_STATUS_COUNTS_SQL = "WITH " + REPAIRED_ORDERS_SQL + """
SELECT order_status, count(*) AS orders FROM repaired_orders WHERE order_status IS NOT NULL
GROUP BY order_status ORDER BY orders DESC, order_status"""

TOP_SUPPLIERS_BY_ORDERS_SQL = "WITH " + REPAIRED_ORDERS_SQL + """,
counts AS (SELECT supplier_id, count(*) AS orders FROM repaired_orders WHERE supplier_id IS NOT NULL
           GROUP BY supplier_id)
SELECT CAST(row_number() OVER (ORDER BY orders DESC, supplier_id) AS INTEGER) AS rank, supplier_id, orders
FROM counts ORDER BY rank LIMIT 10"""

SHIPMENTS_DROP_INVALID_SQL = "WITH " + CLEANED_SHIPMENTS_SQL + """
SELECT *, CASE WHEN quantity_shipped > 0 THEN damage_units / quantity_shipped ELSE 0.0 END AS damage_rate
FROM cleaned_shipments
WHERE shipment_id IS NOT NULL AND po_id IS NOT NULL AND warehouse_id IS NOT NULL AND store_id IS NOT NULL
  AND shipment_date IS NOT NULL AND expected_delivery_date IS NOT NULL
  AND ordered_quantity > 0 AND quantity_shipped > 0"""

WAREHOUSE_DEMAND_SQL = "WITH " + CLEANED_SALES_SQL + """
SELECT s.date, s.product_id, m.warehouse_id, CAST(sum(s.quantity_sold) AS BIGINT) AS demand_units
FROM cleaned_sales s JOIN store_warehouse_map m ON s.store_id = m.store_id
WHERE s.quantity_sold > 0 AND s.unit_price > 0 AND s.sales_amount > 0
  AND s.date IS NOT NULL AND s.product_id IS NOT NULL
GROUP BY s.date, s.product_id, m.warehouse_id"""

DAILY_RECEIPTS_SQL = "WITH " + CLEANED_SHIPMENTS_SQL + """
SELECT actual_delivery_date AS date, product_id, warehouse_id,
       CAST(sum(greatest(quantity_shipped - coalesce(damage_units, 0), 0)) AS BIGINT) AS received_units
FROM cleaned_shipments
WHERE quantity_shipped IS NOT NULL AND actual_delivery_date IS NOT NULL
  AND product_id IS NOT NULL AND warehouse_id IS NOT NULL
GROUP BY actual_delivery_date, product_id, warehouse_id"""

SHIPPING_LANES_SQL = "WITH " + CLEANED_ORDERS_SQL + "," + CLEANED_SHIPMENTS_SQL + """,
matched AS (
  SELECT s.shipment_id, s.po_id, o.supplier_id, o.warehouse_id, su.supplier_region, w.region AS warehouse_region,
         s.quantity_shipped
  FROM cleaned_shipments s
  JOIN cleaned_orders o ON s.po_id = o.po_id
  JOIN suppliers su ON o.supplier_id = su.supplier_id
  JOIN warehouses w ON o.warehouse_id = w.warehouse_id
),
laned AS (
  SELECT *, CASE WHEN supplier_region = warehouse_region THEN 'Local'
                 WHEN supplier_region || '-' || warehouse_region IN
                      ('West-North', 'West-South', 'West-East', 'North-West', 'North-South', 'South-West',
                       'South-North', 'East-West', 'East-North') THEN 'Regional'
                 ELSE 'National' END AS lane
  FROM matched
)
SELECT shipment_id, po_id, supplier_id, warehouse_id, supplier_region, warehouse_region, lane,
       round(500.0 + quantity_shipped * CASE lane WHEN 'Local' THEN 1.5 WHEN 'Regional' THEN 2.5 ELSE 4.0 END, 2)
         AS shipping_cost
FROM laned"""

SUPPLIER_TERMS_SQL = """
WITH tiers AS (
  SELECT supplier_id,
         CASE WHEN performance_tier IN ('Excellent', 'Good', 'Average', 'Poor') THEN performance_tier
              ELSE 'Average' END AS tier
  FROM suppliers)
SELECT supplier_id, tier,
       CAST(CASE tier WHEN 'Excellent' THEN 6 WHEN 'Good' THEN 8 WHEN 'Average' THEN 12 ELSE 17 END AS INTEGER)
         AS lead_time_days,
       CASE tier WHEN 'Excellent' THEN 0.98 WHEN 'Good' THEN 0.95 WHEN 'Average' THEN 0.91 ELSE 0.85 END::DOUBLE
         AS target_fill_rate,
       CASE tier WHEN 'Excellent' THEN 0.005 WHEN 'Good' THEN 0.010 WHEN 'Average' THEN 0.020 ELSE 0.035 END::DOUBLE
         AS target_damage_rate,
       CASE tier WHEN 'Excellent' THEN 0.04 WHEN 'Good' THEN 0.08 WHEN 'Average' THEN 0.15 ELSE 0.25 END::DOUBLE
         AS target_late_rate
FROM tiers"""

SUPPLIER_TIERS_SQL = """
WITH ranked AS (
  SELECT supplier_id, supplier_rating,
         CAST(row_number() OVER (ORDER BY supplier_rating DESC NULLS LAST, supplier_id) - 1 AS INTEGER)
           AS rank_position,
         count(*) OVER () AS n
  FROM suppliers)
SELECT supplier_id, supplier_rating, rank_position,
       CASE WHEN rank_position < floor(0.2 * n) THEN 'Excellent'
            WHEN rank_position < floor(0.5 * n) THEN 'Good'
            WHEN rank_position < floor(0.85 * n) THEN 'Average'
            ELSE 'Poor' END AS tier
FROM ranked"""

SOURCING_SHARES_SQL = """
WITH sup AS (
  SELECT supplier_id, supplier_region, greatest(coalesce(supplier_rating, 0.0), 0.0) AS r FROM suppliers),
local AS (
  SELECT w.warehouse_id, s.supplier_id, s.r FROM warehouses w JOIN sup s ON w.region = s.supplier_region),
fallback AS (
  SELECT w.warehouse_id, s.supplier_id, s.r FROM warehouses w CROSS JOIN sup s
  WHERE w.warehouse_id NOT IN (SELECT warehouse_id FROM local)),
cands AS (SELECT * FROM local UNION ALL SELECT * FROM fallback),
shares AS (
  SELECT warehouse_id, supplier_id,
         CASE WHEN sum(r) OVER (PARTITION BY warehouse_id) > 0 THEN r / sum(r) OVER (PARTITION BY warehouse_id)
              ELSE 1.0 / count(*) OVER (PARTITION BY warehouse_id) END AS share
  FROM cands)
SELECT warehouse_id, supplier_id, share,
       row_number() OVER (PARTITION BY warehouse_id ORDER BY share DESC, supplier_id) = 1 AS preferred
FROM shares"""

_LOT_RISK = "WITH " + CLEANED_LOTS_SQL + """,
aged AS (
  SELECT *, CASE WHEN analysis_date - receipt_date IS NULL THEN NULL
                 ELSE greatest(analysis_date - receipt_date, 0) END AS age_days,
         expiry_date - analysis_date AS remaining_shelf_life_days
  FROM cleaned_lots),
classed AS (
  SELECT *,
         CASE WHEN age_days <= 30 THEN '0-30 Days' WHEN age_days <= 60 THEN '31-60 Days'
              WHEN age_days <= 90 THEN '61-90 Days' WHEN age_days <= 180 THEN '91-180 Days'
              WHEN age_days IS NOT NULL THEN '180+ Days' END AS age_bucket,
         CASE WHEN remaining_shelf_life_days <= 0 THEN 'EXPIRED'
              WHEN remaining_shelf_life_days / CASE WHEN shelf_life_days IS NOT NULL THEN greatest(shelf_life_days, 1) END <= 0.10 THEN 'CRITICAL'
              WHEN remaining_shelf_life_days / CASE WHEN shelf_life_days IS NOT NULL THEN greatest(shelf_life_days, 1) END <= 0.25 THEN 'HIGH'
              WHEN remaining_shelf_life_days / CASE WHEN shelf_life_days IS NOT NULL THEN greatest(shelf_life_days, 1) END <= 0.50 THEN 'MEDIUM'
              WHEN remaining_shelf_life_days / CASE WHEN shelf_life_days IS NOT NULL THEN greatest(shelf_life_days, 1) END IS NOT NULL THEN 'LOW' END
           AS expiry_risk,
         remaining_units * unit_cost AS inventory_value
  FROM aged)"""

RECORDED_LOT_RISK_SQL = _LOT_RISK + """
SELECT lot_id, product_id, warehouse_id, remaining_units, CAST(age_days AS INTEGER) AS age_days,
       CAST(remaining_shelf_life_days AS INTEGER) AS remaining_shelf_life_days, age_bucket, expiry_risk,
       inventory_value,
       CASE WHEN expiry_risk IN ('EXPIRED', 'CRITICAL', 'HIGH') THEN inventory_value ELSE 0.0 END
         AS expiry_risk_value,
       CASE WHEN expiry_risk IN ('EXPIRED', 'CRITICAL', 'HIGH') THEN 1 ELSE 0 END AS expiry_risk_flag
FROM classed"""

LOT_AUDIT_SQL = _LOT_RISK + """
SELECT count(*) FILTER (WHERE remaining_units < 0) AS negative_remaining,
       count(*) FILTER (WHERE analysis_date - receipt_date < 0) AS negative_age,
       count(*) FILTER (WHERE expiry_risk = 'EXPIRED') AS expired_lots,
       count(*) FILTER (WHERE expiry_risk = 'CRITICAL') AS critical_lots,
       count(*) FILTER (WHERE expiry_risk = 'HIGH') AS high_lots
FROM classed"""

STOCK_LEDGER_AUDIT_SQL = "WITH " + CLEANED_STOCK_SQL + """
SELECT count(*) FILTER (WHERE closing_stock < 0) AS negative_closing,
       count(*) FILTER (WHERE closing_stock <> greatest(opening_stock + received_units - sold_units
                                                        - damaged_units - expired_units, 0)) AS closing_mismatch,
       count(*) FILTER (WHERE sold_units > demand_units) AS oversold,
       count(*) FILTER (WHERE stockout_units <> greatest(demand_units - sold_units, 0)) AS stockout_mismatch,
       count(*) FILTER (WHERE received_units < 0) AS negative_received
FROM cleaned_stock"""

SHIPMENT_AUDIT_SQL = f"""
WITH typed AS (
  SELECT shipment_id, ordered_quantity, quantity_shipped, damage_units,
         {_day('shipment_date')} AS shipment_date, {_day('actual_delivery_date')} AS actual_delivery_date,
         greatest(quantity_shipped - coalesce(damage_units, 0), 0) AS delivered
  FROM shipments)
SELECT count(*) - count(DISTINCT shipment_id) - max(CASE WHEN shipment_id IS NULL THEN 1 ELSE 0 END)
         AS duplicate_ids,
       count(*) FILTER (WHERE quantity_shipped > ordered_quantity) AS over_shipped,
       count(*) FILTER (WHERE delivered > quantity_shipped) AS over_delivered,
       count(*) FILTER (WHERE damage_units > quantity_shipped) AS over_damaged,
       count(*) FILTER (WHERE actual_delivery_date < shipment_date) AS early_delivery
FROM typed"""


def _dup(table: str, source: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, 'DUPLICATE_CHECK' AS "check", '{key}' AS "column",
       CAST(v AS VARCHAR) AS value, round(v / greatest(n, 1) * 100, 2) AS percentage,
       CASE WHEN v > 0 THEN 'FAIL' ELSE 'PASS' END AS status, v AS violations
FROM (SELECT count(*) AS n,
             count(*) - count(DISTINCT {key}) - max(CASE WHEN {key} IS NULL THEN 1 ELSE 0 END) AS v
      FROM {source})"""


RAW_DUPLICATE_CHECK_SQL = " UNION ALL ".join([
    _dup("fact_sales", "store_sales", "sale_id"), _dup("fact_inventory", "stock_levels", "inventory_id"),
    _dup("fact_purchase_orders", "purchase_orders", "po_id"), _dup("fact_shipments", "shipments", "shipment_id"),
    _dup("fact_inventory_aging", "inventory_lots", "lot_id")])

_SALES_COLUMNS = ("sale_id", "date", "date_id", "product_id", "store_id", "quantity_sold", "unit_price", "discount",
                  "sales_amount", "promotion_flag", "loaded_at")

NULL_PROFILE_SQL = " UNION ALL ".join(f"""
SELECT 'store_sales' AS table_name, 'NULL_CHECK' AS "check", '{c}' AS "column", CAST(v AS VARCHAR) AS value,
       round(v / greatest(n, 1) * 100, 2) AS percentage, CASE WHEN v > 0 THEN 'WARNING' ELSE 'PASS' END AS status,
       v AS violations
FROM (SELECT count(*) AS n, count(*) - count({c}) AS v FROM store_sales)""" for c in _SALES_COLUMNS)

SALES_FOREIGN_KEYS_SQL = "WITH " + CLEANED_SALES_SQL + """,
calendar AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id
  FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2028-01-01', INTERVAL 1 DAY) AS t(d)),
counts AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products)) AS p,
         count(*) FILTER (WHERE store_id IS NULL OR store_id NOT IN (SELECT store_id FROM stores)) AS s,
         count(*) FILTER (WHERE date_id IS NULL OR date_id NOT IN (SELECT date_id FROM calendar)) AS d
  FROM cleaned_sales)
SELECT 'fact_sales' AS table_name, 'FOREIGN_KEY_CHECK' AS "check", c AS "column", CAST(v AS VARCHAR) AS value,
       round(v / greatest(n, 1) * 100, 2) AS percentage, CASE WHEN v > 0 THEN 'FAIL' ELSE 'PASS' END AS status,
       v AS violations
FROM (SELECT n, 'product_id' AS c, p AS v FROM counts UNION ALL SELECT n, 'store_id', s FROM counts
      UNION ALL SELECT n, 'date_id', d FROM counts)"""

PRODUCT_POPULARITY_SQL = "WITH " + CLEANED_SALES_SQL + """,
units AS (
  SELECT p.product_id, CAST(coalesce(sum(s.quantity_sold), 0) AS BIGINT) AS units_sold
  FROM products p LEFT JOIN cleaned_sales s
    ON s.product_id = p.product_id AND s.quantity_sold > 0 AND s.unit_price > 0 AND s.sales_amount > 0
  GROUP BY p.product_id)
SELECT product_id, units_sold,
       CASE WHEN avg(units_sold) OVER () > 0 THEN units_sold / avg(units_sold) OVER () ELSE 1.0 END AS popularity
FROM units"""

PRICE_SALES_SQL = "WITH " + CLEANED_SALES_SQL + """
SELECT s.sale_id, CAST(strftime(s.date, '%Y%m%d') AS INTEGER) AS date_id, s.product_id, s.quantity_sold,
       CAST(p.selling_price AS DECIMAL(12, 2)) AS selling_price,
       coalesce(CAST(s.discount AS DECIMAL(12, 4)), 0) AS discount,
       CAST(round(s.quantity_sold * CAST(p.selling_price AS DECIMAL(12, 2))
                  * (1 - coalesce(CAST(s.discount AS DECIMAL(12, 4)), 0)), 2) AS DECIMAL(15, 2)) AS list_amount,
       s.sales_amount
FROM cleaned_sales s JOIN products p ON s.product_id = p.product_id
WHERE s.quantity_sold > 0"""

_SCORED = "WITH " + CLEANED_ORDERS_SQL + "," + CLEANED_SHIPMENTS_SQL + """,
matched AS (
  SELECT s.*, o.supplier_id AS order_supplier, o.warehouse_id AS order_warehouse, o.order_date,
         su.supplier_region, w.region AS warehouse_region
  FROM cleaned_shipments s
  JOIN cleaned_orders o ON s.po_id = o.po_id
  JOIN suppliers su ON o.supplier_id = su.supplier_id
  JOIN warehouses w ON o.warehouse_id = w.warehouse_id
),
laned AS (
  SELECT *, CASE WHEN supplier_region = warehouse_region THEN 'Local'
                 WHEN supplier_region || '-' || warehouse_region IN
                      ('West-North', 'West-South', 'West-East', 'North-West', 'North-South', 'South-West',
                       'South-North', 'East-West', 'East-North') THEN 'Regional'
                 ELSE 'National' END AS lane,
         CASE WHEN quantity_shipped IS NOT NULL
              THEN greatest(quantity_shipped - coalesce(damage_units, 0), 0) END AS quantity_delivered,
         CASE WHEN actual_delivery_date IS NOT NULL AND expected_delivery_date IS NOT NULL
              THEN CASE WHEN actual_delivery_date <= expected_delivery_date THEN 1 ELSE 0 END END AS on_time_flag
  FROM matched
),
scored AS (
  SELECT shipment_id, po_id, order_supplier AS supplier_id, order_warehouse AS warehouse_id, store_id,
         coalesce(shipment_date, order_date) AS shipment_date, lane,
         round(500.0 + quantity_shipped * CASE lane WHEN 'Local' THEN 1.5 WHEN 'Regional' THEN 2.5 ELSE 4.0 END, 2)
           AS shipping_cost,
         quantity_delivered,
         CASE WHEN actual_delivery_date IS NOT NULL AND expected_delivery_date IS NOT NULL
              THEN greatest(actual_delivery_date - expected_delivery_date, 0) END AS delay_days,
         CASE WHEN ordered_quantity = 0 THEN 0.0 ELSE round(quantity_delivered / ordered_quantity, 4) END
           AS fill_rate,
         on_time_flag,
         CASE WHEN quantity_delivered >= ordered_quantity THEN 1
              WHEN quantity_delivered IS NOT NULL AND ordered_quantity IS NOT NULL THEN 0 END AS in_full_flag,
         CASE WHEN on_time_flag IS NOT NULL THEN
              CASE WHEN on_time_flag = 1 AND quantity_delivered >= ordered_quantity THEN 1 ELSE 0 END END
           AS otif_flag,
         1 - on_time_flag AS late_shipment_flag,
         CASE WHEN quantity_shipped = 0 THEN 0.0 ELSE round(damage_units / quantity_shipped, 4) END AS damage_rate,
         ordered_quantity, quantity_shipped, damage_units, actual_delivery_date, order_date
  FROM laned
)"""

SHIPMENT_SCORING_SQL = _SCORED + """
SELECT shipment_id, po_id, supplier_id, warehouse_id, store_id, shipment_date, lane, shipping_cost,
       quantity_delivered, delay_days, fill_rate, on_time_flag, in_full_flag, otif_flag, late_shipment_flag,
       damage_rate
FROM scored"""

SHIPMENT_SUMMARY_SQL = _SCORED + """
SELECT count(*) AS shipments, CAST(sum(ordered_quantity) AS BIGINT) AS ordered_units,
       CAST(sum(quantity_shipped) AS BIGINT) AS shipped_units,
       CAST(sum(quantity_delivered) AS BIGINT) AS delivered_units,
       CAST(sum(damage_units) AS BIGINT) AS damaged_units, sum(shipping_cost) AS shipping_cost,
       avg(fill_rate) * 100 AS fill_rate_pct, avg(otif_flag) * 100 AS otif_pct,
       avg(late_shipment_flag) * 100 AS late_pct, avg(damage_rate) * 100 AS damage_rate_pct
FROM scored"""

SUPPLIER_SCORECARD_SQL = _SCORED + """
SELECT supplier_id, count(DISTINCT po_id) AS orders, avg(actual_delivery_date - order_date) AS avg_lead_time_days,
       avg(fill_rate) AS fill_rate, avg(on_time_flag) AS on_time_rate, avg(otif_flag) AS otif_rate,
       avg(damage_rate) AS damage_rate, sum(shipping_cost) AS freight_cost
FROM scored GROUP BY supplier_id"""

DEMAND_TREND_SQL = "WITH " + PUBLISHED_SALES_SQL + """,
monthly AS (
  SELECT st.region, CAST(date_trunc('month', c.date) AS DATE) AS month, sum(s.revenue) AS rev,
         sum(s.quantity_sold) AS units
  FROM published_sales s JOIN calendar_days c ON s.date_id = c.date_id JOIN stores st ON s.store_id = st.store_id
  GROUP BY 1, 2),
span AS (SELECT min(month) AS lo, max(month) AS hi FROM monthly),
months AS (
  SELECT CAST(m AS DATE) AS month
  FROM span, range(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP) + INTERVAL 1 MONTH, INTERVAL 1 MONTH) AS t(m)),
regions AS (SELECT DISTINCT region FROM monthly),
filled AS (
  SELECT r.region, m.month, coalesce(x.rev, 0.0) AS revenue, CAST(coalesce(x.units, 0) AS BIGINT) AS units
  FROM regions r CROSS JOIN months m
  LEFT JOIN monthly x ON x.region IS NOT DISTINCT FROM r.region AND x.month = m.month)
SELECT region, month, revenue, units, revenue - lag(revenue) OVER w AS revenue_change,
       CASE WHEN lag(revenue) OVER w <> 0 THEN (revenue - lag(revenue) OVER w) / lag(revenue) OVER w END
         AS revenue_change_pct
FROM filled WINDOW w AS (PARTITION BY region ORDER BY month)"""

EXPECTED_DEMAND_SQL = "WITH " + CLEANED_SALES_SQL + """,
valid AS (SELECT * FROM cleaned_sales WHERE quantity_sold > 0 AND unit_price > 0 AND sales_amount > 0),
units AS (
  SELECT p.product_id, CAST(coalesce(sum(v.quantity_sold), 0) AS BIGINT) AS units_sold
  FROM products p LEFT JOIN valid v ON v.product_id = p.product_id GROUP BY p.product_id),
pop AS (
  SELECT product_id,
         CASE WHEN avg(units_sold) OVER () > 0 THEN units_sold / avg(units_sold) OVER () ELSE 1.0 END AS popularity
  FROM units),
factored AS (
  SELECT v.sale_id, v.date, v.store_id, v.product_id, v.quantity_sold,
         greatest(1.0, 20.0 * pop.popularity * CASE p.category WHEN 'Food & Beverages' THEN 1.25::DOUBLE
                       WHEN 'Packaged Foods' THEN 1.15::DOUBLE WHEN 'Personal Care' THEN 0.85::DOUBLE
                       WHEN 'Household Care' THEN 0.75::DOUBLE ELSE 1.0::DOUBLE END) AS base,
         CASE st.store_type WHEN 'Hypermarket' THEN 1.80::DOUBLE WHEN 'Supermarket' THEN 1.40::DOUBLE
              WHEN 'Modern Trade' THEN 1.25::DOUBLE WHEN 'General Trade' THEN 0.90::DOUBLE
              WHEN 'Convenience Store' THEN 0.65::DOUBLE ELSE 1.0::DOUBLE END AS f_type,
         CASE st.region WHEN 'West' THEN 1.15::DOUBLE WHEN 'North' THEN 1.05::DOUBLE WHEN 'South' THEN 1.10::DOUBLE
              WHEN 'East' THEN 0.90::DOUBLE ELSE 1.0::DOUBLE END AS f_region,
         [0.95::DOUBLE, 0.90, 1.00, 1.05, 1.10, 1.00, 0.95, 1.00, 1.05, 1.25, 1.35, 1.20][month(v.date)] AS f_month,
         CASE WHEN dayofweek(v.date) IN (0, 6) THEN 1.2::DOUBLE ELSE 1.0::DOUBLE END AS f_weekend,
         CASE WHEN v.promotion_flag = 1 THEN 1.3::DOUBLE ELSE 1.0::DOUBLE END AS f_promo
  FROM valid v JOIN pop ON v.product_id = pop.product_id JOIN products p ON v.product_id = p.product_id
  JOIN stores st ON v.store_id = st.store_id
  WHERE v.date IS NOT NULL)
SELECT sale_id, date, store_id, product_id,
       CAST(round_even(base * f_type * f_region * f_month * f_weekend * f_promo, 0) AS BIGINT) AS expected_units,
       quantity_sold
FROM factored"""


def _table_checks(table: str, source: str, columns, key: str, negatives=(), ranges=(), fks=()) -> list[str]:
    """Report rows of one table's checks as SQL selects over ``source``."""
    def row(check, column, v, warn=False):
        status = "'WARNING'" if warn else "'FAIL'"
        return (f"SELECT '{table}' AS table_name, '{check}' AS \"check\", '{column}' AS \"column\", "
                f"CAST(({v}) AS VARCHAR) AS value, round(({v}) / greatest((SELECT count(*) FROM {source}), 1) * 100, 2)"
                f" AS percentage, CASE WHEN ({v}) > 0 THEN {status} ELSE 'PASS' END AS status, "
                f"CAST(({v}) AS BIGINT) AS violations")
    rows = [row("NULL_CHECK", c, f"SELECT count(*) - count({c}) FROM {source}", warn=True) for c in columns]
    rows.append(row("DUPLICATE_CHECK", key,
                    f"SELECT count(*) - count(DISTINCT {key}) - max(CASE WHEN {key} IS NULL THEN 1 ELSE 0 END) "
                    f"FROM {source}"))
    rows += [row("NEGATIVE_VALUE_CHECK", c, f"SELECT count(*) FILTER (WHERE {c} < 0) FROM {source}")
             for c in negatives]
    rows += [row("RANGE_CHECK", c, f"SELECT count(*) FILTER (WHERE {c} < {lo} OR {c} > {hi}) FROM {source}")
             for c, lo, hi in ranges]
    rows += [row("FOREIGN_KEY_CHECK", c, f"SELECT count(*) FILTER (WHERE {c} IS NULL OR {c} NOT IN "
                                         f"(SELECT {pc} FROM {parent} WHERE {pc} IS NOT NULL)) FROM {source}")
             for c, parent, pc in fks]
    return rows


QUALITY_REPORT_SQL = "WITH " + ",".join([CLEANED_SALES_SQL, CLEANED_STOCK_SQL, CLEANED_ORDERS_SQL,
                                          CLEANED_SHIPMENTS_SQL, CLEANED_LOTS_SQL]) + "\n" + "\nUNION ALL\n".join(
    _table_checks("fact_sales", "cleaned_sales", _SALES_COLUMNS, "sale_id", ("quantity_sold", "sales_amount"),
                  (("discount", 0, 1),))
    + _table_checks("fact_inventory", "cleaned_stock",
                    ("inventory_id", "date", "date_id", "product_id", "warehouse_id", "opening_stock",
                     "demand_units", "received_units", "sold_units", "closing_stock", "damaged_units",
                     "expired_units", "stockout_units", "stockout_flag"), "inventory_id",
                    ("opening_stock", "received_units", "sold_units", "closing_stock", "damaged_units",
                     "expired_units", "stockout_units"))
    + _table_checks("fact_purchase_orders", "cleaned_orders",
                    ("po_id", "order_date", "date_id", "supplier_id", "product_id", "warehouse_id",
                     "ordered_quantity", "received_quantity", "unit_cost", "order_status", "reorder_point",
                     "safety_stock", "lead_time_days", "expected_delivery_date"), "po_id",
                    ("ordered_quantity", "received_quantity", "unit_cost"))
    + _table_checks("fact_shipments", "cleaned_shipments",
                    ("shipment_id", "po_id", "supplier_id", "product_id", "warehouse_id", "store_id",
                     "shipment_date", "expected_delivery_date", "actual_delivery_date", "ordered_quantity",
                     "quantity_shipped", "damage_units"), "shipment_id", ("quantity_shipped", "damage_units"),
                    fks=(("po_id", "cleaned_orders", "po_id"),))
    + _table_checks("fact_inventory_aging", "cleaned_lots",
                    ("lot_id", "shipment_id", "po_id", "product_id", "warehouse_id", "receipt_date", "expiry_date",
                     "received_units", "remaining_units", "unit_cost", "shelf_life_days", "analysis_date"),
                    "lot_id", ("remaining_units",)))

_GRID = "WITH " + CLEANED_SALES_SQL + "," + CLEANED_SHIPMENTS_SQL + """,
demand AS (
  SELECT s.date, s.product_id, m.warehouse_id, sum(s.quantity_sold) AS d
  FROM cleaned_sales s JOIN store_warehouse_map m ON s.store_id = m.store_id
  WHERE s.quantity_sold > 0 AND s.unit_price > 0 AND s.sales_amount > 0
    AND s.date IS NOT NULL AND s.product_id IS NOT NULL
  GROUP BY 1, 2, 3),
receipts AS (
  SELECT actual_delivery_date AS date, product_id, warehouse_id,
         sum(greatest(quantity_shipped - coalesce(damage_units, 0), 0)) AS r
  FROM cleaned_shipments
  WHERE quantity_shipped IS NOT NULL AND actual_delivery_date IS NOT NULL
    AND product_id IS NOT NULL AND warehouse_id IS NOT NULL
  GROUP BY 1, 2, 3),
span AS (SELECT min(date) AS lo, max(date) AS hi FROM (SELECT date FROM demand UNION ALL SELECT date FROM receipts)),
days AS (
  SELECT CAST(d AS DATE) AS date
  FROM span, range(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP) + INTERVAL 1 DAY, INTERVAL 1 DAY) AS t(d)),
keys AS (
  SELECT p.product_id, w.warehouse_id
  FROM (SELECT DISTINCT product_id FROM products) p CROSS JOIN (SELECT DISTINCT warehouse_id FROM warehouses) w),
grid AS (
  SELECT k.product_id, k.warehouse_id, days.date, CAST(coalesce(dm.d, 0) AS BIGINT) AS demand_units,
         CAST(coalesce(rc.r, 0) AS BIGINT) AS received_units
  FROM keys k CROSS JOIN days
  LEFT JOIN demand dm ON dm.product_id = k.product_id AND dm.warehouse_id = k.warehouse_id AND dm.date = days.date
  LEFT JOIN receipts rc ON rc.product_id = k.product_id AND rc.warehouse_id = k.warehouse_id
                       AND rc.date = days.date),
opening AS (
  SELECT k.product_id, k.warehouse_id,
         CAST(floor(greatest(10.0, coalesce(a.mean_d, 10.0) * 15)) AS BIGINT) AS opening_stock
  FROM keys k LEFT JOIN (SELECT product_id, warehouse_id, avg(d) AS mean_d FROM demand GROUP BY 1, 2) a
    ON a.product_id = k.product_id AND a.warehouse_id = k.warehouse_id)"""

STOCK_GRID_SQL = _GRID + " SELECT * FROM grid"

OPENING_STOCK_SQL = _GRID + " SELECT * FROM opening"

DEMAND_PROFILE_SQL = _GRID + """
SELECT product_id, warehouse_id, avg(demand_units) AS avg_daily_demand FROM grid GROUP BY 1, 2"""

# The lost-sales roll-forward stated as the closed form of closing = max(previous closing + received - demand, 0).
STOCK_LEDGER_SQL = _GRID + """,
summed AS (
  SELECT g.*, o.opening_stock AS first_opening,
         o.opening_stock + sum(received_units - demand_units) OVER (
           PARTITION BY g.product_id, g.warehouse_id ORDER BY g.date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p
  FROM grid g JOIN opening o ON g.product_id = o.product_id AND g.warehouse_id = o.warehouse_id),
rolled AS (
  SELECT *, min(p) OVER (PARTITION BY product_id, warehouse_id ORDER BY date
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p_min
  FROM summed),
closed AS (SELECT *, CAST(p - least(0, p_min) AS BIGINT) AS closing_stock FROM rolled),
opened AS (
  SELECT *, coalesce(lag(closing_stock) OVER (PARTITION BY product_id, warehouse_id ORDER BY date), first_opening)
              AS opening_stock
  FROM closed)
SELECT product_id, warehouse_id, date, CAST(opening_stock AS BIGINT) AS opening_stock, demand_units,
       received_units, CAST(0 AS BIGINT) AS damaged_units, CAST(0 AS BIGINT) AS expired_units,
       CAST(least(demand_units, opening_stock + received_units) AS BIGINT) AS sold_units,
       CAST(demand_units - least(demand_units, opening_stock + received_units) AS BIGINT) AS stockout_units,
       CASE WHEN demand_units > opening_stock + received_units THEN 1 ELSE 0 END AS stockout_flag,
       closing_stock
FROM opened"""

STORE_WAREHOUSE_ASSIGN_SQL = """
WITH regional AS (
  SELECT region AS pool_region, warehouse_id,
         row_number() OVER (PARTITION BY region ORDER BY warehouse_id) - 1 AS member,
         count(*) OVER (PARTITION BY region) AS pool_size
  FROM warehouses WHERE region IS NOT NULL),
everyone AS (
  SELECT warehouse_id, row_number() OVER (ORDER BY warehouse_id) - 1 AS member, count(*) OVER () AS pool_size
  FROM warehouses),
hashed AS (
  SELECT s.store_id, r.pool_size AS regional_size, (SELECT max(pool_size) FROM everyone) AS all_size,
         CASE WHEN r.pool_size IS NOT NULL THEN s.region END AS pool_region,
         CAST(('0x' || substr(md5(s.store_id), 1, 8)) AS UBIGINT) AS h
  FROM stores s LEFT JOIN (SELECT DISTINCT pool_region, pool_size FROM regional) r ON s.region = r.pool_region)
SELECT h.store_id, coalesce(r.warehouse_id, e.warehouse_id) AS warehouse_id, h.pool_region
FROM hashed h
LEFT JOIN regional r ON h.pool_region = r.pool_region AND r.member = h.h % h.regional_size
LEFT JOIN everyone e ON h.pool_region IS NULL AND e.member = h.h % h.all_size"""

PROCESSED_TABLE_WRITE_SQL = CLEAN_SALES_SQL

SALES_STREAM_INGEST_SQL = CLEAN_SALES_SQL

SALES_STREAM_DAILY_REVENUE_SQL = "WITH " + CLEANED_SALES_SQL + """,
flagged AS (
  SELECT date, sales_amount,
         epoch(loaded_at) < (date - DATE '1970-01-01' + 8) * 86400 AS on_time
  FROM cleaned_sales WHERE date IS NOT NULL)
SELECT date, sum(CASE WHEN on_time THEN sales_amount END) AS revenue,
       CAST(count(*) FILTER (WHERE on_time) AS BIGINT) AS sales,
       CAST(count(*) FILTER (WHERE NOT on_time) AS BIGINT) AS late_sales
FROM flagged GROUP BY date ORDER BY date"""

ETL_RUN_SQL = "WITH " + ",".join([CLEANED_SALES_SQL, CLEANED_STOCK_SQL, CLEANED_ORDERS_SQL, CLEANED_SHIPMENTS_SQL,
                                   CLEANED_LOTS_SQL]) + """
SELECT 'fact_sales' AS table_name, (SELECT count(*) FROM store_sales) AS rows_in,
       (SELECT count(*) FROM cleaned_sales) AS rows_out
UNION ALL SELECT 'fact_inventory', (SELECT count(*) FROM stock_levels), (SELECT count(*) FROM cleaned_stock)
UNION ALL SELECT 'fact_purchase_orders', (SELECT count(*) FROM purchase_orders), (SELECT count(*) FROM cleaned_orders)
UNION ALL SELECT 'fact_shipments', (SELECT count(*) FROM shipments), (SELECT count(*) FROM cleaned_shipments)
UNION ALL SELECT 'fact_inventory_aging', (SELECT count(*) FROM inventory_lots), (SELECT count(*) FROM cleaned_lots)"""


def _constraints(table: str, source: str, key: str, not_null=(), fks=(), max_len=None, unique=()) -> list[str]:
    def row(kind, column, v):
        return (f"SELECT '{table}' AS table_name, '{kind}' AS constraint_type, '{column}' AS \"column\", "
                f"CAST(({v}) AS BIGINT) AS violations")
    rows = [row("PRIMARY_KEY", key, f"SELECT count(*) - count(DISTINCT {key}) FROM {source}")]
    rows += [row("UNIQUE", c, f"SELECT count({c}) - count(DISTINCT {c}) FROM {source}") for c in unique]
    rows += [row("NOT_NULL", c, f"SELECT count(*) - count({c}) FROM {source}") for c in not_null]
    rows += [row("FOREIGN_KEY", c, f"SELECT count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN "
                                   f"(SELECT {pc} FROM {parent} WHERE {pc} IS NOT NULL)) FROM {source}")
             for c, parent, pc in fks]
    if max_len is not None:
        rows.append(row("LENGTH", key, f"SELECT count(*) FILTER (WHERE length({key}) > {max_len}) FROM {source}"))
    return rows


STAR_CONSTRAINT_CHECK_SQL = "WITH " + ",".join([CLEANED_SALES_SQL, CLEANED_STOCK_SQL, CLEANED_ORDERS_SQL,
                                                 CLEANED_SHIPMENTS_SQL, CLEANED_LOTS_SQL]) + """,
calendar AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id, CAST(d AS DATE) AS date
  FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2028-01-01', INTERVAL 1 DAY) AS t(d))
""" + "\nUNION ALL\n".join(
    _constraints("dim_product", "products", "product_id", max_len=30)
    + _constraints("dim_supplier", "suppliers", "supplier_id", max_len=30)
    + _constraints("dim_warehouse", "warehouses", "warehouse_id", max_len=30)
    + _constraints("dim_store", "stores", "store_id", max_len=30)
    + _constraints("dim_date", "calendar", "date_id", unique=("date",))
    + _constraints("fact_sales", "cleaned_sales", "sale_id", ("sale_id", "date_id", "product_id", "store_id"),
                   (("date_id", "calendar", "date_id"), ("product_id", "products", "product_id"),
                    ("store_id", "stores", "store_id")), 40)
    + _constraints("fact_inventory", "cleaned_stock", "inventory_id",
                   ("inventory_id", "date_id", "product_id", "warehouse_id"),
                   (("date_id", "calendar", "date_id"), ("product_id", "products", "product_id"),
                    ("warehouse_id", "warehouses", "warehouse_id")), 50)
    + _constraints("fact_purchase_orders", "cleaned_orders", "po_id",
                   ("po_id", "supplier_id", "product_id", "warehouse_id"),
                   (("date_id", "calendar", "date_id"), ("supplier_id", "suppliers", "supplier_id"),
                    ("product_id", "products", "product_id"), ("warehouse_id", "warehouses", "warehouse_id")), 40)
    + _constraints("fact_shipments", "cleaned_shipments", "shipment_id", ("shipment_id", "warehouse_id", "store_id"),
                   (("po_id", "cleaned_orders", "po_id"), ("warehouse_id", "warehouses", "warehouse_id"),
                    ("store_id", "stores", "store_id")), 40)
    + _constraints("fact_inventory_aging", "cleaned_lots", "lot_id", ("lot_id", "product_id", "warehouse_id"),
                   (("product_id", "products", "product_id"), ("warehouse_id", "warehouses", "warehouse_id")), 50))

# The roll-forward with shrinkage as a recursion over days: one row per key per step, the
# key's days held as lists so each step only looks up its own day.
SHRINK_LEDGER_SQL = _GRID + """,
days_by_key AS (
  SELECT g.product_id, g.warehouse_id, list(g.date ORDER BY g.date) AS dts,
         list(g.demand_units ORDER BY g.date) AS dem, list(g.received_units ORDER BY g.date) AS rec,
         any_value(o.opening_stock) AS first_opening
  FROM grid g JOIN opening o ON g.product_id = o.product_id AND g.warehouse_id = o.warehouse_id
  GROUP BY g.product_id, g.warehouse_id),
ledger_steps AS (
  WITH RECURSIVE led(product_id, warehouse_id, t, opening) AS (
    SELECT product_id, warehouse_id, 1, first_opening FROM days_by_key
    UNION ALL
    SELECT l.product_id, l.warehouse_id, l.t + 1,
           greatest(l.opening + d.rec[l.t] - least(CAST(round_even(l.opening * 0.002::DOUBLE, 0) AS BIGINT), l.opening), 0)
           - least(d.dem[l.t], greatest(l.opening + d.rec[l.t]
                                        - least(CAST(round_even(l.opening * 0.002::DOUBLE, 0) AS BIGINT), l.opening), 0))
    FROM led l JOIN days_by_key d ON l.product_id = d.product_id AND l.warehouse_id = d.warehouse_id
    WHERE l.t < len(d.dts))
  SELECT * FROM led),
valued AS (
  SELECT l.product_id, l.warehouse_id, d.dts[l.t] AS date, l.opening AS opening_stock,
         d.dem[l.t] AS demand_units, d.rec[l.t] AS received_units,
         least(CAST(round_even(l.opening * 0.002::DOUBLE, 0) AS BIGINT), l.opening) AS damaged_units
  FROM ledger_steps l JOIN days_by_key d ON l.product_id = d.product_id AND l.warehouse_id = d.warehouse_id),
finished AS (
  SELECT *, greatest(opening_stock + received_units - damaged_units, 0) AS available FROM valued)
SELECT product_id, warehouse_id, date, CAST(opening_stock AS BIGINT) AS opening_stock,
       CAST(demand_units AS BIGINT) AS demand_units, CAST(received_units AS BIGINT) AS received_units,
       CAST(damaged_units AS BIGINT) AS damaged_units, CAST(0 AS BIGINT) AS expired_units,
       CAST(least(demand_units, available) AS BIGINT) AS sold_units,
       CAST(demand_units - least(demand_units, available) AS BIGINT) AS stockout_units,
       CASE WHEN demand_units > available THEN 1 ELSE 0 END AS stockout_flag,
       CAST(available - least(demand_units, available) AS BIGINT) AS closing_stock
FROM finished"""

STOCK_LEDGER_SHRINK_SQL = SHRINK_LEDGER_SQL

INVENTORY_BUILD_SQL = SHRINK_LEDGER_SQL

INVENTORY_SUMMARY_SQL = f"""
SELECT CAST(sum(demand_units) AS BIGINT) AS demand_units, CAST(sum(sold_units) AS BIGINT) AS sold_units,
       CAST(sum(received_units) AS BIGINT) AS received_units, CAST(sum(closing_stock) AS BIGINT) AS closing_stock,
       CAST(sum(stockout_units) AS BIGINT) AS stockout_units, CAST(sum(expired_units) AS BIGINT) AS expired_units,
       CAST(sum(damaged_units) AS BIGINT) AS damaged_units,
       sum(stockout_units) / greatest(sum(demand_units), 1) AS stockout_rate
FROM ({SHRINK_LEDGER_SQL}) AS ledger"""

REVIEW_SNAPSHOTS_SQL = f"""
WITH ledger AS ({SHRINK_LEDGER_SQL})
SELECT product_id, warehouse_id, date, closing_stock FROM ledger
WHERE (date - (SELECT min(date) FROM ledger)) % 7 = 0"""

STOCKOUT_HOTSPOTS_SQL = f"""
WITH ledger AS ({SHRINK_LEDGER_SQL}),
per AS (
  SELECT warehouse_id, product_id, count(*) FILTER (WHERE stockout_flag = 1) AS stockout_days,
         CAST(sum(stockout_units) AS BIGINT) AS lost_units
  FROM ledger GROUP BY 1, 2),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY warehouse_id
                                    ORDER BY stockout_days DESC, lost_units DESC, product_id) AS INTEGER) AS rank
  FROM per WHERE stockout_days >= 1)
SELECT warehouse_id, rank, product_id, stockout_days, lost_units FROM ranked WHERE rank <= 5"""

LOST_SALES_BY_CATEGORY_SQL = f"""
WITH ledger AS ({SHRINK_LEDGER_SQL})
SELECT p.category, CAST(date_trunc('month', l.date) AS DATE) AS month,
       CAST(sum(l.stockout_units) AS BIGINT) AS lost_units,
       coalesce(sum(l.stockout_units * p.selling_price), 0.0) AS lost_revenue
FROM ledger l LEFT JOIN products p ON l.product_id = p.product_id
GROUP BY 1, 2"""

WAREHOUSE_HEALTH_SQL = f"""
WITH ledger AS ({SHRINK_LEDGER_SQL}),
daily AS (
  SELECT l.warehouse_id, l.date, sum(l.closing_stock) AS stock, sum(l.closing_stock * p.unit_cost) AS value,
         sum(l.sold_units) AS sold, sum(l.demand_units) AS demand, sum(l.damaged_units) AS damaged
  FROM ledger l LEFT JOIN products p ON l.product_id = p.product_id GROUP BY 1, 2),
per AS (
  SELECT warehouse_id,
         sum(CASE WHEN date = (SELECT max(date) FROM ledger) THEN coalesce(value, 0.0) END) AS stock_value,
         sum(CASE WHEN date = (SELECT max(date) FROM ledger) THEN stock END) AS last_stock,
         sum(sold) AS sold, sum(demand) AS demand, sum(damaged) AS damaged, avg(stock) AS avg_daily_stock,
         count(*) AS days
  FROM daily GROUP BY 1)
SELECT w.warehouse_id, per.stock_value,
       CASE WHEN demand <> 0 THEN sold / demand END AS availability, per.avg_daily_stock,
       CASE WHEN w.capacity_units <> 0 THEN avg_daily_stock / w.capacity_units END AS utilisation,
       CASE WHEN avg_daily_stock <> 0 THEN sold / avg_daily_stock END AS turnover,
       CASE WHEN sold / days <> 0 THEN last_stock / (sold / days) END AS days_of_cover,
       CASE WHEN sold + damaged <> 0 THEN damaged / (sold + damaged) END AS damaged_share
FROM warehouses w LEFT JOIN per ON w.warehouse_id = per.warehouse_id"""

_AGED_LOTS = f"""
WITH ledger AS ({SHRINK_LEDGER_SQL}),
""" + CLEANED_SHIPMENTS_SQL + """,
lots AS (
  SELECT s.shipment_id, s.po_id, s.product_id, s.warehouse_id, s.actual_delivery_date AS receipt_date,
         s.actual_delivery_date + p.shelf_life_days AS expiry_date,
         greatest(s.quantity_shipped - coalesce(s.damage_units, 0), 0) AS received_units,
         p.unit_cost, p.shelf_life_days
  FROM cleaned_shipments s LEFT JOIN products p ON s.product_id = p.product_id
  WHERE s.actual_delivery_date IS NOT NULL AND s.quantity_shipped IS NOT NULL
    AND greatest(s.quantity_shipped - coalesce(s.damage_units, 0), 0) > 0),
sold AS (SELECT product_id, warehouse_id, sum(sold_units) AS s FROM ledger GROUP BY 1, 2),
drained AS (
  SELECT l.*, CAST(least(l.received_units, greatest(0, sum(l.received_units) OVER (
             PARTITION BY l.product_id, l.warehouse_id ORDER BY l.receipt_date, l.shipment_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - coalesce(sold.s, 0))) AS BIGINT) AS remaining_units,
         (SELECT max(date) FROM ledger) AS analysis_date
  FROM lots l LEFT JOIN sold ON l.product_id IS NOT DISTINCT FROM sold.product_id
                            AND l.warehouse_id IS NOT DISTINCT FROM sold.warehouse_id),
aged AS (
  SELECT *, greatest(analysis_date - receipt_date, 0) AS age_days,
         expiry_date - analysis_date AS remaining_shelf_life_days
  FROM drained),
classed AS (
  SELECT *,
         CASE WHEN age_days <= 30 THEN '0-30 Days' WHEN age_days <= 60 THEN '31-60 Days'
              WHEN age_days <= 90 THEN '61-90 Days' WHEN age_days <= 180 THEN '91-180 Days'
              WHEN age_days IS NOT NULL THEN '180+ Days' END AS age_bucket,
         CASE WHEN remaining_shelf_life_days <= 0 THEN 'EXPIRED'
              WHEN shelf_life_days IS NULL THEN NULL
              WHEN remaining_shelf_life_days / greatest(shelf_life_days, 1) <= 0.10 THEN 'CRITICAL'
              WHEN remaining_shelf_life_days / greatest(shelf_life_days, 1) <= 0.25 THEN 'HIGH'
              WHEN remaining_shelf_life_days / greatest(shelf_life_days, 1) <= 0.50 THEN 'MEDIUM'
              ELSE 'LOW' END AS expiry_risk,
         remaining_units * unit_cost AS inventory_value
  FROM aged),
aged_lots AS (
  SELECT shipment_id, po_id, product_id, warehouse_id, receipt_date, expiry_date, received_units, remaining_units,
         unit_cost, shelf_life_days, analysis_date, CAST(age_days AS INTEGER) AS age_days,
         CAST(remaining_shelf_life_days AS INTEGER) AS remaining_shelf_life_days, age_bucket, expiry_risk,
         inventory_value,
         CASE WHEN expiry_risk IN ('EXPIRED', 'CRITICAL', 'HIGH') THEN inventory_value ELSE 0.0 END
           AS expiry_risk_value,
         CASE WHEN expiry_risk IN ('EXPIRED', 'CRITICAL', 'HIGH') THEN 1 ELSE 0 END AS expiry_risk_flag
  FROM classed)"""

AGING_BUILD_SQL = _AGED_LOTS + " SELECT * FROM aged_lots"

AGING_SUMMARY_SQL = _AGED_LOTS + """
SELECT * FROM (
  SELECT 'age_bucket' AS group_type, age_bucket AS label, CAST(sum(remaining_units) AS BIGINT) AS remaining_units,
         sum(expiry_risk_value) AS expiry_risk_value
  FROM aged_lots WHERE age_bucket IS NOT NULL GROUP BY age_bucket
  UNION ALL
  SELECT 'expiry_risk', expiry_risk, CAST(sum(remaining_units) AS BIGINT), sum(expiry_risk_value)
  FROM aged_lots WHERE expiry_risk IS NOT NULL GROUP BY expiry_risk
  UNION ALL
  SELECT 'total', 'ALL', CAST(sum(remaining_units) AS BIGINT), sum(expiry_risk_value) FROM aged_lots)"""

EXPIRY_RISK_BY_SUPPLIER_SQL = _AGED_LOTS + """
SELECT s.supplier_id, count(*) AS lots, CAST(sum(a.remaining_units) AS BIGINT) AS remaining_units,
       sum(a.inventory_value) AS inventory_value, sum(a.expiry_risk_value) AS expiry_risk_value,
       CASE WHEN sum(a.inventory_value) <> 0 THEN sum(a.expiry_risk_value) / sum(a.inventory_value) END AS risk_share
FROM aged_lots a LEFT JOIN cleaned_shipments s ON a.shipment_id = s.shipment_id
GROUP BY s.supplier_id"""

REORDER_SIGNALS_SQL = f"""
WITH ledger AS ({SHRINK_LEDGER_SQL}),
snap AS (
  SELECT product_id, warehouse_id, date, closing_stock FROM ledger
  WHERE (date - (SELECT min(date) FROM ledger)) % 7 = 0),
profile AS (SELECT product_id, warehouse_id, avg(demand_units) AS a FROM ledger GROUP BY 1, 2),
shares AS (SELECT * FROM ({SOURCING_SHARES_SQL})),
terms AS (SELECT * FROM ({SUPPLIER_TERMS_SQL})),
leads AS (
  SELECT sh.warehouse_id, t.lead_time_days AS lt FROM shares sh JOIN terms t ON sh.supplier_id = t.supplier_id
  WHERE sh.preferred),
rows AS (
  SELECT s.product_id, s.warehouse_id, s.date, s.closing_stock AS stock, p.a, l.lt,
         0.2 * p.a * l.lt AS safety
  FROM snap s JOIN profile p ON s.product_id = p.product_id AND s.warehouse_id = p.warehouse_id
  JOIN leads l ON s.warehouse_id = l.warehouse_id
  WHERE p.a > 0 AND s.warehouse_id IN (SELECT warehouse_id FROM warehouses)),
pointed AS (SELECT *, a * (lt + 7) + safety AS rop, stock / a AS cover FROM rows)
SELECT product_id, warehouse_id, date, stock, a AS avg_daily_demand, CAST(lt AS INTEGER) AS lead_time_days,
       safety AS safety_stock, rop AS reorder_point, cover AS cover_days,
       CAST(least(floor(greatest(100.0, 30 * a + rop - stock)), floor(greatest(100.0, 60 * a))) AS BIGINT)
         AS order_quantity
FROM pointed WHERE stock < rop OR cover < lt + 7 + 5"""

EXECUTIVE_OVERVIEW_SQL = f"""
SELECT s.revenue, s.units, i.stockout_rate, p.order_value, h.fill_rate_pct, h.otif_pct,
       a.expiry_risk_value AS value_at_risk
FROM ({SALES_SUMMARY_SQL}) s, ({INVENTORY_SUMMARY_SQL}) i, ({PURCHASE_SUMMARY_SQL}) p,
     ({SHIPMENT_SUMMARY_SQL}) h, (SELECT * FROM ({AGING_SUMMARY_SQL}) WHERE group_type = 'total') a"""

COST_BREAKDOWN_SQL = _AGED_LOTS + "," + REPAIRED_ORDERS_SQL + "," + _SCORED[len("WITH "):].replace(
    CLEANED_ORDERS_SQL + ",", "", 1).replace(CLEANED_SHIPMENTS_SQL + ",", "", 1) + """,
parts AS (
  SELECT 'purchase' AS cost_type, coalesce(sum(ordered_quantity * unit_cost), 0.0) AS amount FROM repaired_orders
  UNION ALL SELECT 'freight', coalesce(sum(shipping_cost), 0.0) FROM scored
  UNION ALL SELECT 'transit_damage', coalesce(sum(s.damage_units * p.unit_cost), 0.0)
            FROM scored s JOIN cleaned_shipments c ON s.shipment_id = c.shipment_id
            LEFT JOIN products p ON c.product_id = p.product_id
  UNION ALL SELECT 'expiry_risk', coalesce(sum(expiry_risk_value), 0.0) FROM aged_lots)
SELECT cost_type, amount, CASE WHEN sum(amount) OVER () <> 0 THEN amount / sum(amount) OVER () END AS share
FROM parts"""

SALES_CONFORM_SQL = "WITH " + CLEANED_SALES_SQL + """
SELECT sale_id, date_id, product_id, store_id, quantity_sold, CAST(unit_price AS DECIMAL(12, 2)) AS unit_price,
       CAST(discount AS DECIMAL(12, 4)) AS discount, CAST(sales_amount AS DECIMAL(15, 2)) AS sales_amount,
       CAST(revenue AS DECIMAL(15, 2)) AS revenue, CAST(gross_sales AS DECIMAL(15, 2)) AS gross_sales, date,
       promotion_flag
FROM cleaned_sales"""

_SIGNALS_CTES, _SIGNALS_SELECT = REORDER_SIGNALS_SQL.split("\nSELECT product_id, warehouse_id, date, stock,", 1)

REPLENISHMENT_PLAN_SQL = _SIGNALS_CTES + """,
signals AS (
  SELECT product_id, warehouse_id, date, stock,""" + _SIGNALS_SELECT + """),
preferred AS (SELECT warehouse_id, supplier_id FROM shares WHERE preferred),
plan AS (
  SELECT g.date AS order_date, pr.supplier_id, g.product_id, g.warehouse_id, g.order_quantity AS ordered_quantity,
         p.unit_cost, g.lead_time_days, g.date + g.lead_time_days AS expected_delivery_date,
         CASE WHEN g.date + g.lead_time_days <= (SELECT max(date) FROM ledger) THEN 'Received' ELSE 'Pending' END
           AS order_status,
         g.reorder_point, g.safety_stock
  FROM signals g JOIN products p ON g.product_id = p.product_id AND p.unit_cost > 0
  JOIN preferred pr ON g.warehouse_id = pr.warehouse_id)
SELECT printf('PO%08d', row_number() OVER (ORDER BY order_date, product_id, warehouse_id)) AS po_id, *
FROM plan"""

FIFO_REMAINING_DATED_SQL = _AGED_LOTS + """,
day_receipts AS (
  SELECT product_id, warehouse_id, receipt_date AS date, sum(received_units) AS r FROM lots GROUP BY 1, 2, 3),
events AS (
  SELECT product_id, warehouse_id, date, sold_units AS s, 0 AS r, 1 AS is_day FROM ledger
  UNION ALL SELECT product_id, warehouse_id, date, 0, r, 0 FROM day_receipts),
gaps AS (
  SELECT product_id, warehouse_id, is_day, s,
         sum(r) OVER w - sum(s) OVER w AS gap
  FROM events
  WINDOW w AS (PARTITION BY product_id, warehouse_id ORDER BY date, is_day
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
consumed AS (
  SELECT product_id, warehouse_id,
         CASE WHEN max(is_day) = 1 THEN sum(s) + least(0, min(CASE WHEN is_day = 1 THEN gap END)) ELSE 0 END AS used
  FROM gaps GROUP BY 1, 2)
SELECT l.shipment_id, l.product_id, l.warehouse_id, l.receipt_date, l.received_units,
       CAST(least(l.received_units, greatest(0, sum(l.received_units) OVER (
         PARTITION BY l.product_id, l.warehouse_id ORDER BY l.receipt_date, l.shipment_id
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - coalesce(c.used, 0))) AS BIGINT) AS remaining_units
FROM lots l LEFT JOIN consumed c ON l.product_id IS NOT DISTINCT FROM c.product_id
                                AND l.warehouse_id IS NOT DISTINCT FROM c.warehouse_id"""

STAR_PUBLISH_SQL = "WITH " + ",".join([CLEANED_SALES_SQL, CLEANED_STOCK_SQL, CLEANED_ORDERS_SQL,
                                        CLEANED_SHIPMENTS_SQL, CLEANED_LOTS_SQL]) + """,
calendar AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id
  FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2028-01-01', INTERVAL 1 DAY) AS t(d)),
kept_orders AS (
  SELECT * FROM cleaned_orders
  WHERE po_id IS NOT NULL AND supplier_id IS NOT NULL AND product_id IS NOT NULL AND warehouse_id IS NOT NULL
    AND (date_id IS NULL OR date_id IN (SELECT date_id FROM calendar))
    AND supplier_id IN (SELECT supplier_id FROM suppliers) AND product_id IN (SELECT product_id FROM products)
    AND warehouse_id IN (SELECT warehouse_id FROM warehouses) AND length(po_id) <= 40)
SELECT 'dim_product' AS table_name, (SELECT count(*) FROM products) AS row_count
UNION ALL SELECT 'dim_supplier', (SELECT count(*) FROM suppliers)
UNION ALL SELECT 'dim_warehouse', (SELECT count(*) FROM warehouses)
UNION ALL SELECT 'dim_store', (SELECT count(*) FROM stores)
UNION ALL SELECT 'dim_date', (SELECT count(*) FROM calendar)
UNION ALL SELECT 'fact_sales', (
  SELECT count(*) FROM cleaned_sales
  WHERE sale_id IS NOT NULL AND date_id IS NOT NULL AND product_id IS NOT NULL AND store_id IS NOT NULL
    AND date_id IN (SELECT date_id FROM calendar) AND product_id IN (SELECT product_id FROM products)
    AND store_id IN (SELECT store_id FROM stores) AND length(sale_id) <= 40)
UNION ALL SELECT 'fact_inventory', (
  SELECT count(*) FROM cleaned_stock
  WHERE inventory_id IS NOT NULL AND date_id IS NOT NULL AND product_id IS NOT NULL AND warehouse_id IS NOT NULL
    AND date_id IN (SELECT date_id FROM calendar) AND product_id IN (SELECT product_id FROM products)
    AND warehouse_id IN (SELECT warehouse_id FROM warehouses) AND length(inventory_id) <= 50)
UNION ALL SELECT 'fact_purchase_orders', (SELECT count(*) FROM kept_orders)
UNION ALL SELECT 'fact_shipments', (
  SELECT count(*) FROM cleaned_shipments
  WHERE shipment_id IS NOT NULL AND warehouse_id IS NOT NULL AND store_id IS NOT NULL
    AND (po_id IS NULL OR po_id IN (SELECT po_id FROM kept_orders))
    AND warehouse_id IN (SELECT warehouse_id FROM warehouses) AND store_id IN (SELECT store_id FROM stores)
    AND length(shipment_id) <= 40)
UNION ALL SELECT 'fact_inventory_aging', (
  SELECT count(*) FROM cleaned_lots
  WHERE lot_id IS NOT NULL AND product_id IS NOT NULL AND warehouse_id IS NOT NULL
    AND product_id IN (SELECT product_id FROM products) AND warehouse_id IN (SELECT warehouse_id FROM warehouses)
    AND length(lot_id) <= 50)"""


# The order, its deliveries and its booked lots, each summed per order before they meet.
ORDER_RECEIPT_MATCH_SQL = f"""
WITH o AS (SELECT po_id, greatest(coalesce(ordered_quantity, 0), 0) AS units, unit_cost
           FROM ({CLEAN_PURCHASE_ORDERS_SQL}) WHERE po_id IS NOT NULL),
s AS (SELECT po_id, sum(CASE WHEN actual_delivery_date IS NULL THEN 0
                        ELSE greatest(coalesce(quantity_shipped, 0) - coalesce(damage_units, 0), 0) END) AS units
      FROM ({CLEAN_SHIPMENTS_SQL}) WHERE po_id IS NOT NULL GROUP BY po_id),
l AS (SELECT po_id, sum(coalesce(received_units, 0)) AS units FROM ({CLEAN_LOTS_SQL}) WHERE po_id IS NOT NULL GROUP BY po_id),
m AS (SELECT coalesce(o.po_id, s.po_id, l.po_id) AS po_id, o.po_id IS NOT NULL AS ordered, o.unit_cost,
             coalesce(o.units, 0) AS a, coalesce(s.units, 0) AS b, coalesce(l.units, 0) AS c
      FROM o FULL JOIN s ON o.po_id = s.po_id FULL JOIN l ON l.po_id = coalesce(o.po_id, s.po_id))
SELECT po_id, a::BIGINT, b::BIGINT, c::BIGINT,
       CASE WHEN NOT ordered THEN 'NO_ORDER' WHEN b = 0 AND c = 0 THEN 'OPEN' WHEN c = 0 THEN 'NOT_BOOKED'
            WHEN b = 0 THEN 'NOT_DELIVERED' WHEN b <> c THEN 'BOOKED_DIFFERS' WHEN b > a THEN 'OVER'
            WHEN b < a THEN 'SHORT' ELSE 'MATCHED' END AS finding,
       least(a, b)::DOUBLE * unit_cost AS payable_value
FROM m"""
