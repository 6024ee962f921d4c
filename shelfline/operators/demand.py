"""Demand: product popularity, planning-factor demand, list pricing and forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.operators.windows import running_total
from shelfline.session import materialize

# Planning factors for expected demand.
CATEGORY_FACTORS = {"Food & Beverages": 1.25, "Packaged Foods": 1.15, "Personal Care": 0.85,
                    "Household Care": 0.75}
STORE_TYPE_FACTORS = {"Hypermarket": 1.80, "Supermarket": 1.40, "Modern Trade": 1.25, "General Trade": 0.90,
                      "Convenience Store": 0.65}
REGION_FACTORS = {"West": 1.15, "North": 1.05, "South": 1.10, "East": 0.90}
# Month factors, January to December.
MONTH_FACTORS = (0.95, 0.90, 1.00, 1.05, 1.10, 1.00, 0.95, 1.00, 1.05, 1.25, 1.35, 1.20)
WEEKEND_FACTOR = 1.2
PROMOTION_FACTOR = 1.3
BASE_UNITS = 20.0


def _factor(mapping: dict, key: Column) -> Column:
    lookup = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(float(v)))])
    return F.coalesce(F.try_element_at(lookup, key), F.lit(1.0))


def product_popularity(valid_sales: DataFrame, products: DataFrame) -> DataFrame:
    """units_sold per product and popularity = units / catalog mean (1 for all when nothing sold)."""
    units = valid_sales.groupBy("product_id").agg(F.sum("quantity_sold").cast("bigint").alias("_u"))
    per_product = (products.select("product_id").distinct().join(units, "product_id", "left")
                   .select("product_id", F.coalesce("_u", F.lit(0)).cast("bigint").alias("units_sold")))
    mean = per_product.agg(F.avg("units_sold").alias("_mean"))
    return (per_product.crossJoin(F.broadcast(mean))
            .select("product_id", "units_sold",
                    F.when(F.col("_mean") > 0, F.col("units_sold") / F.col("_mean")).otherwise(F.lit(1.0))
                    .alias("popularity")))


def expected_demand(valid_sales: DataFrame, popularity: DataFrame, products: DataFrame,
                    stores: DataFrame) -> DataFrame:
    """Expected units per sale from the planning factors, rounded half to even, beside units sold."""
    s = (valid_sales.filter(F.col("date").isNotNull())
         .join(popularity.select("product_id", "popularity"), "product_id")
         .join(products.select("product_id", "category"), "product_id")
         .join(stores.select("store_id", "store_type", "region"), "store_id"))
    base = F.greatest(F.lit(1.0), F.lit(BASE_UNITS) * F.col("popularity") * _factor(CATEGORY_FACTORS, F.col("category")))
    month = F.element_at(F.array(*[F.lit(v) for v in MONTH_FACTORS]), F.month("date"))
    weekend = F.when(F.dayofweek("date").isin(1, 7), WEEKEND_FACTOR).otherwise(1.0)
    promo = F.when(F.col("promotion_flag") == 1, PROMOTION_FACTOR).otherwise(1.0)
    value = (base * _factor(STORE_TYPE_FACTORS, F.col("store_type")) * _factor(REGION_FACTORS, F.col("region"))
             * month * weekend * promo)
    return s.select("sale_id", "date", "store_id", "product_id",
                    F.bround(value, 0).cast("bigint").alias("expected_units"), "quantity_sold")


def price_sales(cleaned: DataFrame, products: DataFrame) -> DataFrame:
    """List amount = quantity x list price x (1 - discount), exact decimals, half up to 2 places."""
    price = F.col("selling_price").cast("decimal(12,2)")
    discount = F.coalesce(F.col("discount").cast("decimal(12,4)"), F.lit(0).cast("decimal(12,4)"))
    amount = F.round(F.col("quantity_sold").cast("decimal(10,0)") * price * (F.lit(1).cast("decimal(1,0)") - discount), 2)
    return (cleaned.filter(F.col("quantity_sold") > 0)
            .join(products.select("product_id", "selling_price"), "product_id")
            .select("sale_id",
                    (F.year("date") * 10000 + F.month("date") * 100 + F.dayofmonth("date")).cast("int").alias("date_id"),
                    "product_id", "quantity_sold", price.alias("selling_price"), discount.alias("discount"),
                    amount.cast("decimal(15,2)").alias("list_amount"), "sales_amount"))


def demand_forecast(daily: DataFrame, horizon_days: int = 28, level_days: int = 56) -> DataFrame:
    """Daily demand forecast per product and warehouse for ``horizon_days`` after the history.

    ``daily`` is a dense (key, date, demand_units) history, zero days included.
    The level is the key's mean demand over its last ``level_days`` days; a
    weekday profile (mean by weekday over the mean of all days, 1 without
    demand) shapes it.  Windows and aggregates are per key, so the work grows
    with keys x days and never gathers a key's history in one place.
    """
    key = ["product_id", "warehouse_id"]
    last = daily.groupBy(*key).agg(F.max("date").alias("_last"), F.avg("demand_units").alias("_mean"))
    hist = daily.join(last, key)
    recent = (hist.filter(F.datediff("_last", "date") < level_days)
              .groupBy(*key).agg(F.avg("demand_units").alias("_level")))
    weekday = (hist.groupBy(*key, F.dayofweek("date").alias("_dow"))
               .agg(F.avg("demand_units").alias("_dow_mean")))
    horizon = (last.join(recent, key)
               .select(*key, "_level", "_mean",
                       F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", horizon_days))).alias("date")))
    shaped = horizon.withColumn("_dow", F.dayofweek("date")).join(weekday, [*key, "_dow"], "left")
    factor = F.when(F.col("_mean") > 0, F.coalesce(F.col("_dow_mean"), F.lit(0.0)) / F.col("_mean")).otherwise(1.0)
    return shaped.select(*key, "date", (F.col("_level") * factor).alias("forecast_units"))


def forecast_accuracy(rows: DataFrame, horizon: int = 28) -> DataFrame:
    """Error of ``demand_forecast`` on the last ``horizon`` days, per key of ``rows`` (date, key, demand_units).

    Days without a row count as 0.  The forecast sees only days before the
    hold-out; ``plain_mae`` is the error of the key's mean over the same days.
    """
    key = ["product_id", "warehouse_id"]
    rows = materialize(rows.select(*key, "date", "demand_units"))
    span = rows.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    days = (rows.select(*key).distinct().crossJoin(F.broadcast(span))
            .select(*key, "last", F.explode(F.sequence("first", "last")).alias("date")))
    daily = materialize(days.join(rows, [*key, "date"], "left").select(
        *key, "date", F.coalesce("demand_units", F.lit(0)).alias("demand_units"),
        (F.datediff("last", "date") < horizon).alias("held_out")))
    before = daily.where(~F.col("held_out"))
    plain = before.groupBy(*key).agg(F.avg("demand_units").alias("plain"))
    error = lambda c: F.avg(F.abs(F.coalesce(c, F.lit(0.0)) - F.col("demand_units")))
    return (daily.where("held_out").join(demand_forecast(before, horizon), [*key, "date"], "left")
            .join(plain, key, "left").groupBy(*key)
            .agg(F.sum("demand_units").cast("bigint").alias("actual_units"),
                 F.coalesce(F.sum("forecast_units"), F.lit(0.0)).alias("forecast_units"),
                 error("forecast_units").alias("mae"), error("plain").alias("plain_mae")))


def product_segments(valid_sales: DataFrame, products: DataFrame) -> DataFrame:
    """Every product's class by its share of revenue (``abc``) and by how steadily it sells (``xyz``).

    Products stand by revenue, largest first: A while those before make up less
    than 80 percent of the total, then B to 95 percent, then C.  ``variation`` is
    the deviation of monthly units over their mean, months without sales included;
    X up to 0.5, Y up to 1, else Z.  Units are whole numbers, so their squares are
    summed exactly and no row per product and empty month is needed.
    """
    catalog = products.select("product_id").distinct()
    sold = valid_sales.filter(F.col("date").isNotNull()).join(catalog, "product_id", "left_semi")
    monthly = materialize(sold.groupBy("product_id", F.trunc("date", "month").alias("_month")).agg(
        F.sum("quantity_sold").alias("_units"), F.sum("sales_amount").alias("_revenue")))
    span = monthly.agg((F.months_between(F.max("_month"), F.min("_month")) + 1).cast("int").alias("_months"),
                       F.sum("_revenue").alias("_total"))
    units = F.col("_units").cast("decimal(18,0)")
    sums = monthly.groupBy("product_id").agg(
        F.sum("_revenue").alias("revenue"), F.sum(units).cast("decimal(18,0)").alias("_sum"),
        F.sum((units * units).cast("decimal(28,0)")).cast("decimal(30,0)").alias("_squares"))
    spread = F.col("_months").cast("decimal(6,0)") * F.col("_squares") - F.col("_sum") * F.col("_sum")
    rows = (catalog.join(sums, "product_id", "left").crossJoin(F.broadcast(span))  # one row
            .withColumn("revenue", F.coalesce("revenue", F.lit(0.0)))
            .withColumn("variation", F.sqrt(spread.cast("double")) / F.col("_sum").cast("double"))
            .withColumn("_size", F.when(F.col("revenue") > 0, -F.floor(F.log2("revenue") * 16)).otherwise(F.lit(1 << 20))))
    ranked = running_total(rows, [], "_size", [F.desc("revenue"), F.col("product_id")], "revenue", "_through")
    before = F.col("_through") - F.col("revenue")
    return ranked.select(
        "product_id", "revenue",
        F.when(before < 0.8 * F.col("_total"), "A").when(before < 0.95 * F.col("_total"), "B").otherwise("C").alias("abc"),
        "variation", F.when(F.col("variation") <= 0.5, "X").when(F.col("variation") <= 1, "Y").otherwise("Z").alias("xyz"))
