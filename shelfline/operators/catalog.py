"""Product catalog: keyword classification, pack-size parsing and the product master."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions import first_number, whole_word_unit

# Category keyword rules in priority order: the first keyword contained in the
# lower-cased category text decides.
CATEGORY_RULES = (
    ("Food & Beverages", ("beverages", "drinks", "juices", "juice", "water", "tea", "coffee")),
    ("Packaged Foods", ("snacks", "biscuits", "cookies", "chocolates", "chocolate", "cereals", "breakfast cereals",
                        "sauces", "sauce", "pasta", "noodles", "chips")),
    ("Personal Care", ("shampoo", "hair care", "skin care", "soap", "toothpaste", "deodorants", "deodorant")),
    ("Household Care", ("detergents", "detergent", "cleaning products", "dishwashing", "dishwasher")),
)
# Units tried in this order as whole words; the label written for each.
UNIT_ORDER = (("kg", "kg"), ("mg", "mg"), ("g", "g"), ("l", "L"), ("ml", "ml"), ("cl", "cl"))
NO_UNIT = "unit"
UNKNOWN = "Unknown"


def classify(text: Column, default: str | None = None) -> Column:
    """Category of the first rule keyword (in rule order) that is a substring of the lower-cased text."""
    lowered = F.lower(text)
    expr = None
    for category, keywords in CATEGORY_RULES:
        for kw in keywords:
            cond = lowered.contains(kw)
            expr = F.when(cond, category) if expr is None else expr.when(cond, category)
    return expr.otherwise(F.lit(default).cast("string"))


def pack_size(text: Column) -> tuple[Column, Column]:
    """(unit_size, unit_of_measure) of a pack-size text; no number gives (NULL, 'unit')."""
    size = first_number(text)
    unit = None
    for word, label in UNIT_ORDER:
        cond = whole_word_unit(text, word)
        unit = F.when(cond, label) if unit is None else unit.when(cond, label)
    unit = F.when(size.isNull(), NO_UNIT).otherwise(F.coalesce(unit, F.lit(NO_UNIT)))
    return size, unit


def classify_products(rows: DataFrame, default: str | None = None) -> DataFrame:
    return rows.select("file_name", "code", "categories", classify(F.col("categories"), default).alias("category"))


def extract_pack_size(rows: DataFrame) -> DataFrame:
    size, unit = pack_size(F.col("quantity"))
    return rows.select("file_name", "quantity", size.alias("unit_size"), unit.alias("unit_of_measure"))


def build_product_master(rows: DataFrame, attributes: DataFrame, default_category: str | None = None) -> DataFrame:
    """Product master from parsed product files and an attribute table keyed by barcode.

    Drops nameless products; brand, countries and packaging default to Unknown;
    category and pack size are derived from the text.  One row per barcode
    survives (smallest file name), then only rows with cost > 0 and price > cost.
    """
    from shelfline.operators.cleaning import first_per_key

    attrs = first_per_key(attributes.select("barcode", "subcategory", "shelf_life_days", "unit_cost",
                                            "selling_price", "product_id"),
                          "barcode", ["product_id"]).drop("product_id")
    size, unit = pack_size(F.col("quantity"))
    named = rows.filter(F.col("product_name").isNotNull())
    master = named.select(
        "file_name", F.col("code").alias("barcode"), "product_name",
        F.coalesce(F.col("brands"), F.lit(UNKNOWN)).alias("brand"),
        classify(F.col("categories"), default_category).alias("category"),
        size.alias("unit_size"), unit.alias("unit_of_measure"),
        F.coalesce(F.col("countries"), F.lit(UNKNOWN)).alias("countries"),
        F.coalesce(F.col("packaging"), F.lit(UNKNOWN)).alias("packaging"))
    joined = master.join(attrs, "barcode", "left")
    one = first_per_key(joined, "barcode", ["file_name"])
    kept = one.filter((F.col("unit_cost") > 0) & (F.col("selling_price") > F.col("unit_cost")))
    return kept.select(F.concat(F.lit("P"), F.col("barcode")).alias("product_id"), "barcode", "product_name", "brand",
                       "category", "subcategory", "unit_size", "unit_of_measure", "shelf_life_days", "unit_cost",
                       "selling_price", "countries", "packaging")


def new_catalog_entries(entries: DataFrame, stored_codes: DataFrame, limit: int | None = None) -> DataFrame:
    """Search-page entries whose trimmed code is new: not blank, not stored, first occurrence wins.

    ``stored_codes`` has one column ``code``.  Order is page file name then
    position; ``limit`` keeps only that many new codes in that order.
    """
    from shelfline.operators.cleaning import first_per_key

    trimmed = F.regexp_replace(F.col("raw_code"), r"(?U)^\s+|\s+$", "")
    cands = entries.withColumn("code", trimmed).filter(F.col("code").isNotNull() & (F.col("code") != "")).drop("raw_code")
    fresh = cands.join(stored_codes.select("code").distinct(), "code", "left_anti")
    first = first_per_key(fresh, "code", ["file_name", "position"])
    cols = ["code", "product_name", "brands", "categories", "quantity", "countries", "packaging", "file_name",
            "position"]
    if limit is not None:
        first = first.orderBy("file_name", "position").limit(limit)
    return first.select(*cols)
