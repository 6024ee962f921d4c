"""Cleaning of the raw fact exports and shared row-level repairs.

The raw exports carry text dates, NaN prices, repeated ids and out-of-range
values.  Cleaning coerces types without dropping rows, then keeps one row per
id with an explicit, total ordering so that the surviving row never depends on
file order or on how Spark happened to split the input.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions import col_of, day_or_null, no_nan, ratio_or_zero, yyyymmdd
from shelfline.session import materialize

INTEGRAL = ("int", "bigint", "smallint", "tinyint")


# --------------------------------------------------------------------------- generic steps

def require_columns(df: DataFrame, columns: Iterable[str], what: str = "input") -> None:
    """Fail before any job runs when ``df`` lacks one of ``columns``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} is missing required column(s): {', '.join(missing)}")


def normalized_names(columns: Sequence[str]) -> list[str]:
    """Trim and lower-case headers, each space becoming ``_``; colliding names are an error."""
    names = [c.strip().lower().replace(" ", "_") for c in columns]
    seen: dict[str, str] = {}
    for raw, name in zip(columns, names):
        if name in seen:
            raise ValueError(f"columns {seen[name]!r} and {raw!r} both normalise to {name!r}")
        seen[name] = raw
    return names


def normalize_column_names(df: DataFrame) -> DataFrame:
    """``df`` with normalised column names."""
    return df.toDF(*normalized_names(df.columns))


def as_number(c, dtype: str) -> Column:
    """Coerce to a number of ``dtype``; unparseable text and NaN become NULL."""
    value = no_nan(col_of(c).try_cast("double"))
    if dtype in INTEGRAL:
        return value.try_cast(dtype)
    return value.cast(dtype)


def coerce_numbers(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Coerce the named columns that exist; absent columns are ignored."""
    present = {c: t for c, t in columns.items() if c in df.columns}
    return df.withColumns({c: as_number(c, t) for c, t in present.items()})


def coerce_days(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Coerce the named text columns that exist to DATE (strict yyyy-MM-dd)."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: day_or_null(F.col(c).cast("string")) for c in present})


def first_per_key(df: DataFrame, key: str, leading: Sequence[Column | str]) -> DataFrame:
    """Keep one row per ``key``: the smallest in the order ``leading``, then every other
    column in table order (ascending, NULLs first).

    Written as ``min(struct(...))`` per key rather than a window, so Spark
    pre-aggregates.  That sorts the rows of a task, so they are dealt out first:
    a task's memory then doesn't grow with the input files.  A key's rows go to up
    to 16 places and are reduced there before they meet, so a hot key is shared
    between tasks and none ever buffers a whole group.  They are sorted by a hash of
    the key first: ids often start alike, which makes them slow to compare.  Columns named in ``leading`` appear in the
    struct once, so the row travels through the shuffle without a second copy.
    """
    fields, named = [], set()
    for i, o in enumerate(leading):
        if isinstance(o, str):
            fields.append(F.col(o))
            named.add(o)
        else:
            fields.append(o.alias(f"_lead{i}"))
    payload = [c for c in df.columns if c != key]
    fields += [F.col(c) for c in payload if c not in named]
    dealt = (df.withColumn("_part", F.pmod(F.monotonically_increasing_id(), F.lit(16)))
             .repartition(key, "_part").drop("_part"))
    return (dealt.groupBy(F.xxhash64(key).alias("_hash"), key).agg(F.min(F.struct(*fields)).alias("_m"))
            .select(key, *[F.col(f"_m.{c}").alias(c) for c in payload])
            .select(*df.columns))


# --------------------------------------------------------------------------- the five facts

SALES_NUMBERS = {"quantity_sold": "int", "unit_price": "double", "discount": "double",
                 "sales_amount": "double", "date_id": "int", "promotion_flag": "int"}
SALES_COLUMNS = ["sale_id", "date", "date_id", "product_id", "store_id", "quantity_sold", "unit_price",
                 "discount", "sales_amount", "promotion_flag", "loaded_at"]


def typed_sales(raw: DataFrame) -> DataFrame:
    """The sales export with its declared columns and types; nothing is dropped."""
    require_columns(raw, SALES_COLUMNS, "sales export")
    return coerce_days(coerce_numbers(raw.select(*SALES_COLUMNS), SALES_NUMBERS), ["date"])


def sale_in_order() -> Column:
    """A sale's row such that the smallest per id is the one to keep: by ``loaded_at``, then the other columns."""
    return F.struct("loaded_at", *[c for c in SALES_COLUMNS if c not in ("sale_id", "loaded_at")])


def clean_sales(raw: DataFrame) -> DataFrame:
    """Cleaned sales: typed, one row per sale_id (earliest ``loaded_at``), plus revenue measures.

    Ids and text are kept exactly as given.  Exact repeats collapse and a later
    correction under the same id is dropped.  No row is dropped for bad values.
    """
    return sales_measures(first_per_key(typed_sales(raw), "sale_id", ["loaded_at"]))


def restated_sales(raw: DataFrame) -> DataFrame:
    """Sales as last corrected: the latest row of each sale id, beside what was first reported.

    The first row is the one that ``clean_sales`` keeps.  Both are found in one
    aggregate per id.  ``first_date``, ``first_units`` and ``first_revenue`` come
    from it; ``corrected`` tells whether any value but ``loaded_at`` has changed
    since, so exact repeats never count.
    """
    values = [c for c in SALES_COLUMNS if c not in ("sale_id", "loaded_at")]
    both = typed_sales(raw).groupBy("sale_id").agg(F.min(sale_in_order()).alias("_first"), F.max(sale_in_order()).alias("_last"))
    same = reduce(and_, [F.col(f"_first.{c}").eqNullSafe(F.col(f"_last.{c}")) for c in values])
    return both.select("sale_id", *[F.col(f"_last.{c}").alias(c) for c in SALES_COLUMNS if c != "sale_id"],
                       F.col("_first.date").alias("first_date"), F.col("_first.quantity_sold").alias("first_units"),
                       F.col("_first.sales_amount").alias("first_revenue"), (~same).alias("corrected"))


def restatement_by_month(restated: DataFrame) -> DataFrame:
    """First reported and corrected revenue and units, each in the month of its own date."""
    entry = lambda day, first, last: F.struct(
        F.trunc(day, "month").alias("month"), *[c.alias(n) for c, n in zip([*first, *last], (
            "first_revenue", "first_units", "last_revenue", "last_units", "corrected_sales"))])
    no_money, no_units = F.lit(0.0), F.lit(0)
    number = lambda c, zero: F.coalesce(F.col(c), zero)
    entries = F.array(
        entry(F.col("first_date"), [number("first_revenue", no_money), number("first_units", no_units)],
              [no_money, no_units, no_units]),
        entry(F.col("date"), [no_money, no_units],
              [number("sales_amount", no_money), number("quantity_sold", no_units), F.col("corrected").cast("int")]))
    return restated.select(F.inline(entries)).groupBy("month").agg(
        F.sum("first_revenue").alias("first_revenue"), F.sum("last_revenue").alias("last_revenue"),
        *[F.sum(c).cast("bigint").alias(c) for c in ("first_units", "last_units", "corrected_sales")])


def sales_measures(df: DataFrame) -> DataFrame:
    """revenue = sales_amount; gross_sales = quantity_sold x unit_price."""
    return df.withColumns({
        "revenue": F.col("sales_amount"),
        "gross_sales": F.col("quantity_sold").cast("double") * F.col("unit_price"),
    })


STOCK_UNITS = ["opening_stock", "demand_units", "received_units", "sold_units", "closing_stock",
               "damaged_units", "expired_units", "stockout_units"]
STOCK_COLUMNS = ["inventory_id", "date", "date_id", "product_id", "warehouse_id", *STOCK_UNITS, "stockout_flag"]


def clean_stock_levels(raw: DataFrame) -> DataFrame:
    """Cleaned stock ledger export: typed, one row per inventory_id (earliest date, NULLs last)."""
    require_columns(raw, STOCK_COLUMNS, "stock ledger export")
    numbers = {c: "bigint" for c in STOCK_UNITS} | {"date_id": "int", "stockout_flag": "int"}
    typed = coerce_days(coerce_numbers(raw.select(*STOCK_COLUMNS), numbers), ["date"])
    return first_per_key(typed, "inventory_id", [F.col("date").isNull(), "date"])


def stock_measures(df: DataFrame, unit_cost: Column | None = None) -> DataFrame:
    """stockout_rate = stockout / demand (0 unless demand > 0); inventory_value = closing x cost (1.0 by default)."""
    cost = unit_cost if unit_cost is not None else F.lit(1.0)
    return df.withColumns({
        "stockout_rate": ratio_or_zero("stockout_units", "demand_units"),
        "inventory_value": F.col("closing_stock").cast("double") * cost,
    })


ORDER_COLUMNS = ["po_id", "order_date", "date_id", "supplier_id", "product_id", "warehouse_id",
                 "ordered_quantity", "received_quantity", "unit_cost", "order_status", "reorder_point",
                 "safety_stock", "lead_time_days", "expected_delivery_date"]


def clean_purchase_orders(raw: DataFrame) -> DataFrame:
    """Cleaned purchase orders: typed, one row per po_id (earliest order_date, NULLs last)."""
    require_columns(raw, ORDER_COLUMNS, "purchase-order export")
    numbers = {"ordered_quantity": "bigint", "received_quantity": "bigint", "unit_cost": "double"}
    typed = coerce_days(coerce_numbers(raw.select(*ORDER_COLUMNS), numbers),
                        ["order_date", "expected_delivery_date"])
    return first_per_key(typed, "po_id", [F.col("order_date").isNull(), "order_date"])


SHIPMENT_COLUMNS = ["shipment_id", "po_id", "supplier_id", "product_id", "warehouse_id", "store_id",
                    "shipment_date", "expected_delivery_date", "actual_delivery_date", "ordered_quantity",
                    "quantity_shipped", "damage_units"]
SHIPMENT_DATES = ["shipment_date", "expected_delivery_date", "actual_delivery_date"]


def clean_shipments(raw: DataFrame) -> DataFrame:
    """Cleaned shipments: typed, one row per shipment_id, plus damage_rate.

    Repeats of a shipment id are whole-row copies, so any copy may survive.
    """
    require_columns(raw, SHIPMENT_COLUMNS, "shipment export")
    numbers = {"ordered_quantity": "bigint", "quantity_shipped": "bigint", "damage_units": "bigint"}
    typed = coerce_days(coerce_numbers(raw.select(*SHIPMENT_COLUMNS), numbers), SHIPMENT_DATES)
    return typed.dropDuplicates(["shipment_id"]).withColumn(
        "damage_rate", ratio_or_zero("damage_units", "quantity_shipped"))


LOT_COLUMNS = ["lot_id", "shipment_id", "po_id", "product_id", "warehouse_id", "receipt_date", "expiry_date",
               "received_units", "remaining_units", "unit_cost", "shelf_life_days", "analysis_date"]


def clean_lots(raw: DataFrame) -> DataFrame:
    """Cleaned lot register: typed, one row per lot_id, plus inventory_value. Nothing is repaired."""
    require_columns(raw, LOT_COLUMNS, "lot register export")
    numbers = {"received_units": "bigint", "remaining_units": "bigint", "unit_cost": "double",
               "shelf_life_days": "int"}
    typed = coerce_days(coerce_numbers(raw.select(*LOT_COLUMNS), numbers),
                        ["receipt_date", "expiry_date", "analysis_date"])
    return typed.dropDuplicates(["lot_id"]).withColumn(
        "inventory_value", F.col("remaining_units").cast("double") * F.col("unit_cost"))


# --------------------------------------------------------------------------- validations and repairs

def valid_sales(cleaned: DataFrame, fail_when_empty: bool = True, stored: bool = False) -> DataFrame:
    """Sales usable for demand: quantity, price and amount all > 0 (NULL fails).

    With ``fail_when_empty`` the result is checkpointed, so that looking whether
    it is empty doesn't clean the feed a second time.  That is not needed when
    ``cleaned`` is a ``stored`` table.
    """
    kept = (cleaned.filter((F.col("quantity_sold") > 0) & (F.col("unit_price") > 0) & (F.col("sales_amount") > 0))
            .drop("revenue", "gross_sales"))
    if not fail_when_empty:
        return kept
    kept = kept if stored else materialize(kept)
    if kept.isEmpty():
        raise ValueError("no valid sales: every row has a missing or non-positive quantity, price or amount")
    return kept


def repair_purchase_orders(cleaned: DataFrame, sort: bool = False) -> DataFrame:
    """Validate orders and repair received quantities by status.

    Keeps ordered > 0, cost > 0, reorder point >= 0 and safety stock >= 0.
    Received: NULL -> 0; clipped to [0, ordered]; 0 when Pending or In Transit;
    0.9 x ordered (half to even) when Received with 0.
    """
    kept = cleaned.filter((F.col("ordered_quantity") > 0) & (F.col("unit_cost") > 0)
                          & (F.col("reorder_point") >= 0) & (F.col("safety_stock") >= 0))
    ordered = F.col("ordered_quantity")
    received = F.least(F.greatest(F.coalesce(F.col("received_quantity"), F.lit(0)), F.lit(0)), ordered)
    status = F.col("order_status")
    received = (F.when(status.isin("Pending", "In Transit"), F.lit(0))
                .when((status == "Received") & (received == 0), F.bround(F.lit(0.9) * ordered, 0))
                .otherwise(received)).cast("bigint")
    out = kept.withColumn("received_quantity", received).drop("date_id")
    return out.orderBy(F.asc_nulls_last("order_date"), "po_id") if sort else out


def drop_invalid_shipments(cleaned: DataFrame) -> DataFrame:
    """Drop shipments lacking a required field or with a non-positive ordered or shipped quantity."""
    required = ["shipment_id", "po_id", "warehouse_id", "store_id", "shipment_date", "expected_delivery_date",
                "ordered_quantity", "quantity_shipped"]
    return (cleaned.dropna(subset=required)
            .filter((F.col("ordered_quantity") > 0) & (F.col("quantity_shipped") > 0)))


# --------------------------------------------------------------------------- publishing shape

SALES_FACT_SCHEMA = [
    ("sale_id", "string"), ("date_id", "int"), ("product_id", "string"), ("store_id", "string"),
    ("quantity_sold", "int"), ("unit_price", "decimal(12,2)"), ("discount", "decimal(12,4)"),
    ("sales_amount", "decimal(15,2)"), ("revenue", "decimal(15,2)"), ("gross_sales", "decimal(15,2)"),
    ("date", "date"), ("promotion_flag", "int"),
]


def conformed_columns(schema: Sequence[tuple[str, str]]) -> list[Column]:
    """The declared columns, in order and type.

    NaN becomes NULL.  Decimals round half up; a value too large for its decimal
    type raises an error rather than silently becoming NULL.
    """
    out = []
    for name, dtype in schema:
        c = F.col(name)
        if dtype.startswith("decimal"):
            precision, scale = (int(x) for x in dtype[dtype.index("(") + 1:-1].split(","))
            value = no_nan(c)
            limit = 10.0 ** (precision - scale)
            rounded = F.round(value, scale)
            c = (F.when(F.abs(rounded) >= F.lit(limit),
                        F.raise_error(F.concat(F.lit(f"{name} does not fit {dtype}: "), value.cast("string"))))
                 .otherwise(rounded.cast(dtype)))
        elif dtype == "double":
            c = no_nan(c)
        else:
            c = c.cast(dtype)
        out.append(c.alias(name))
    return out


def conform(df: DataFrame, schema: Sequence[tuple[str, str]], what: str = "table") -> DataFrame:
    """Project onto declared columns (see ``conformed_columns``); extra columns are dropped."""
    require_columns(df, [c for c, _ in schema], what)
    return df.select(*conformed_columns(schema))


def conform_sales(cleaned: DataFrame) -> DataFrame:
    return conform(cleaned, SALES_FACT_SCHEMA, "cleaned sales")


def sequential_ids(df: DataFrame, order: Sequence[Column], prefix: str, width: int,
                   id_col: str = "new_id") -> DataFrame:
    """Gap-free ids from 1 in the stated total ``order``: ``prefix`` + number zero-padded to ``width``.

    Distributed like ``zipWithIndex``: the rows are range-partitioned and sorted,
    checkpointed so that the partitioning is fixed, numbered within each
    partition, and offset by the row counts of the earlier partitions (a table
    with one row per partition).  No global window, so no single task sees all
    rows.  Numbers wider than ``width`` keep all their digits.
    """

    spark = df.sparkSession
    keys = [f"_k{i}" for i in range(len(order))]
    keyed = df.select("*", *[o.alias(k) for o, k in zip(order, keys)])
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    fixed = materialize(keyed.repartitionByRange(n, *keys).sortWithinPartitions(*keys))
    local = (fixed.withColumn("_pid", F.spark_partition_id())
             .withColumn("_idx", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)))
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", (F.sum("_n").over(_all_before("_pid")) - F.col("_n")).alias("_off"))
    numbered = local.join(F.broadcast(offsets), "_pid").withColumn("_num", F.col("_off") + F.col("_idx") + 1)
    fmt = f"{prefix}%0{width}d"
    return numbered.withColumn(id_col, F.format_string(fmt, F.col("_num"))).drop(
        "_pid", "_idx", "_off", "_num", *keys)


def _all_before(col: str):
    from pyspark.sql import Window
    return Window.orderBy(col).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_date_id(df: DataFrame, day: str = "date", out: str = "date_id") -> DataFrame:
    return df.withColumn(out, yyyymmdd(day))
