"""Reference SQL for the catalog, series and id-numbering queries (DuckDB dialect).

Parsing uses DuckDB's own JSON functions and RE2 regular expressions, so these
restate the rules with a different parser and regex engine than the Spark jobs.
"""

from shelfline.plans.sales_reports_sql import CLEANED_SALES_SQL


def _norm(expr: str) -> str:
    """White-space runs (Unicode separators included) to one space, trimmed, blank as NULL."""
    return f"NULLIF(trim(regexp_replace({expr}, '[\\s\\p{{Z}}]+', ' ', 'g')), '')"


_FIELDS = ("product_name", "brands", "categories", "quantity", "countries", "packaging")

PRODUCT_FILES_SQL = f"""
product_docs AS (
  SELECT file_name, json_extract(body, '$.product') AS p
  FROM catalog_files
  WHERE NOT starts_with(file_name, 'search_page_') AND json_valid(body)
    AND json_type(json_extract(body, '$.product')) = 'OBJECT'
),
product_rows AS (
  SELECT file_name, coalesce(p->>'code', regexp_replace(file_name, '\\.json$', '')) AS code,
         {", ".join(f"{_norm(f"p->>'{f}'")} AS {f}" for f in _FIELDS)}
  FROM product_docs
)"""

PRODUCT_JSON_READ_SQL = "WITH " + PRODUCT_FILES_SQL + " SELECT * FROM product_rows"

# Keyword rules in priority order, each keyword tested as a substring of the lower-cased text.
CATEGORY_CASE = """CASE
  WHEN contains(lower(categories), 'beverages') THEN 'Food & Beverages'
  WHEN contains(lower(categories), 'drinks') THEN 'Food & Beverages'
  WHEN contains(lower(categories), 'juices') THEN 'Food & Beverages'
  WHEN contains(lower(categories), 'juice') THEN 'Food & Beverages'
  WHEN contains(lower(categories), 'water') THEN 'Food & Beverages'
  WHEN contains(lower(categories), 'tea') THEN 'Food & Beverages'
  WHEN contains(lower(categories), 'coffee') THEN 'Food & Beverages'
  WHEN contains(lower(categories), 'snacks') THEN 'Packaged Foods'
  WHEN contains(lower(categories), 'biscuits') THEN 'Packaged Foods'
  WHEN contains(lower(categories), 'cookies') THEN 'Packaged Foods'
  WHEN contains(lower(categories), 'chocolates') THEN 'Packaged Foods'
  WHEN contains(lower(categories), 'chocolate') THEN 'Packaged Foods'
  WHEN contains(lower(categories), 'cereals') THEN 'Packaged Foods'
  WHEN contains(lower(categories), 'breakfast cereals') THEN 'Packaged Foods'
  WHEN contains(lower(categories), 'sauces') THEN 'Packaged Foods'
  WHEN contains(lower(categories), 'sauce') THEN 'Packaged Foods'
  WHEN contains(lower(categories), 'pasta') THEN 'Packaged Foods'
  WHEN contains(lower(categories), 'noodles') THEN 'Packaged Foods'
  WHEN contains(lower(categories), 'chips') THEN 'Packaged Foods'
  WHEN contains(lower(categories), 'shampoo') THEN 'Personal Care'
  WHEN contains(lower(categories), 'hair care') THEN 'Personal Care'
  WHEN contains(lower(categories), 'skin care') THEN 'Personal Care'
  WHEN contains(lower(categories), 'soap') THEN 'Personal Care'
  WHEN contains(lower(categories), 'toothpaste') THEN 'Personal Care'
  WHEN contains(lower(categories), 'deodorants') THEN 'Personal Care'
  WHEN contains(lower(categories), 'deodorant') THEN 'Personal Care'
  WHEN contains(lower(categories), 'detergents') THEN 'Household Care'
  WHEN contains(lower(categories), 'detergent') THEN 'Household Care'
  WHEN contains(lower(categories), 'cleaning products') THEN 'Household Care'
  WHEN contains(lower(categories), 'dishwashing') THEN 'Household Care'
  WHEN contains(lower(categories), 'dishwasher') THEN 'Household Care'
END"""

PRODUCT_CLASSIFY_SQL = "WITH " + PRODUCT_FILES_SQL + f"""
SELECT file_name, code, categories, {CATEGORY_CASE} AS category FROM product_rows"""


def _word(unit: str) -> str:
    return f"regexp_matches(quantity, '(?i)(^|[^\\p{{L}}\\p{{N}}]){unit}([^\\p{{L}}\\p{{N}}]|$)')"


PACK_SIZE_SQL = f"""
sized AS (
  SELECT *, NULLIF(regexp_extract(quantity, '(\\d+(?:[.,]\\d+)?)', 1), '') AS raw_size FROM product_rows
),
packed AS (
  SELECT *, round(CAST(replace(raw_size, ',', '.') AS DOUBLE), 2) AS unit_size,
         CASE WHEN raw_size IS NULL THEN 'unit'
              WHEN {_word('kg')} THEN 'kg' WHEN {_word('mg')} THEN 'mg' WHEN {_word('g')} THEN 'g'
              WHEN {_word('l')} THEN 'L' WHEN {_word('ml')} THEN 'ml' WHEN {_word('cl')} THEN 'cl'
              ELSE 'unit' END AS unit_of_measure
  FROM sized
)"""

PACK_SIZE_EXTRACT_SQL = "WITH " + PRODUCT_FILES_SQL + "," + PACK_SIZE_SQL + """
SELECT file_name, quantity, unit_size, unit_of_measure FROM packed"""

CATALOG_MASTER_SQL = "WITH " + PRODUCT_FILES_SQL + "," + PACK_SIZE_SQL + f""",
attrs AS (
  SELECT barcode, subcategory, shelf_life_days, unit_cost, selling_price
  FROM (SELECT *, row_number() OVER (PARTITION BY barcode ORDER BY product_id) AS rn FROM products)
  WHERE rn = 1
),
named AS (
  SELECT k.file_name, k.code AS barcode, k.product_name, coalesce(k.brands, 'Unknown') AS brand,
         {CATEGORY_CASE.replace("categories", "k.categories")} AS category, k.unit_size, k.unit_of_measure,
         a.subcategory, a.shelf_life_days, a.unit_cost, a.selling_price,
         coalesce(k.countries, 'Unknown') AS countries, coalesce(k.packaging, 'Unknown') AS packaging
  FROM packed k LEFT JOIN attrs a ON k.code = a.barcode
  WHERE k.product_name IS NOT NULL
),
one AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY barcode ORDER BY file_name) AS rn FROM named) WHERE rn = 1
),
catalog_master AS (
  SELECT 'P' || barcode AS product_id, barcode, product_name, brand, category, subcategory, unit_size,
         unit_of_measure, shelf_life_days, unit_cost, selling_price, countries, packaging
  FROM one WHERE unit_cost > 0 AND selling_price > unit_cost
)"""

CATALOG_BUILD_SQL = CATALOG_MASTER_SQL + " SELECT * FROM catalog_master"

PRODUCTS_BY_CATEGORY_SQL = CATALOG_MASTER_SQL + """
SELECT category, count(*) AS products FROM catalog_master WHERE category IS NOT NULL
GROUP BY category ORDER BY products DESC, category"""

SERIES_INGEST_SQL = """
WITH obs AS (
  SELECT series_id, o->>'date' AS day_text, o->>'value' AS value_text
  FROM series_responses, unnest(CAST(json_extract(body, '$.observations') AS JSON[])) AS t(o)
  WHERE json_valid(body)
)
SELECT CASE WHEN regexp_full_match(day_text, '\\d{4}-\\d{2}-\\d{2}') THEN TRY_CAST(day_text AS DATE) END AS date,
       TRY_CAST(value_text AS DOUBLE) AS value, series_id, series_id AS series_name
FROM obs
WHERE CASE WHEN regexp_full_match(day_text, '\\d{4}-\\d{2}-\\d{2}') THEN TRY_CAST(day_text AS DATE) END
      >= DATE '2020-01-01'"""

SALE_IDS_ASSIGN_SQL = "WITH " + CLEANED_SALES_SQL + """
SELECT printf('S%09d', row_number() OVER (ORDER BY date NULLS LAST, store_id NULLS FIRST, product_id NULLS FIRST,
                                            sale_id)) AS new_sale_id, sale_id
FROM cleaned_sales"""

CATALOG_INCREMENT_SQL = f"""
WITH pages AS (
  SELECT file_name, CAST(json_extract(body, '$.products') AS JSON[]) AS items
  FROM catalog_files WHERE starts_with(file_name, 'search_page_') AND json_valid(body)
),
entries AS (
  SELECT file_name, CAST(pos - 1 AS INTEGER) AS position, item AS p
  FROM pages, unnest(items) WITH ORDINALITY AS t(item, pos)
),
coded AS (
  SELECT regexp_replace(p->>'code', '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g') AS code,
         {", ".join(f"{_norm(f"p->>'{f}'")} AS {f}" for f in _FIELDS)}, file_name, position
  FROM entries
),
fresh AS (
  SELECT * FROM coded
  WHERE code IS NOT NULL AND code <> '' AND code NOT IN (SELECT barcode FROM products WHERE barcode IS NOT NULL)
)
SELECT code, product_name, brands, categories, quantity, countries, packaging, file_name, position
FROM (SELECT *, row_number() OVER (PARTITION BY code ORDER BY file_name, position) AS rn FROM fresh)
WHERE rn = 1"""
