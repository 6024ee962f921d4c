"""Supply network rules: store-to-warehouse assignment, supplier tiers, sourcing shares
and supplier terms.  All work on dimension tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TIERS = ("Excellent", "Good", "Average", "Poor")
# Tier quotas: a supplier at 0-based rank i of n is in the first tier whose cut c has i < floor(c x n).
TIER_CUTS = (0.20, 0.50, 0.85)
# Per tier: (minimum lead days, maximum lead days, late probability).
TIER_LEAD_DAYS = {"Excellent": (3, 7, 0.05), "Good": (5, 10, 0.10), "Average": (7, 14, 0.18),
                  "Poor": (10, 21, 0.30)}
# Per tier: (target fill rate, target damage rate, target late rate).
TIER_TARGETS = {"Excellent": (0.98, 0.005, 0.04), "Good": (0.95, 0.010, 0.08), "Average": (0.91, 0.020, 0.15),
                "Poor": (0.85, 0.035, 0.25)}
FALLBACK_TIER = "Average"


def planning_lead_time(tier: str) -> int:
    """ceil(mean lead days + 3 x late probability)."""
    lo, hi, p_late = TIER_LEAD_DAYS[tier]
    return math.ceil((lo + hi) / 2 + 3 * p_late)


def _map_literal(values: dict) -> F.Column:
    return F.create_map(*[x for k, v in values.items() for x in (F.lit(k), F.lit(v))])


def stable_bucket_hash(c: str) -> F.Column:
    """First 8 hex digits of the MD5 of the text's UTF-8 bytes, as an unsigned integer."""
    return F.conv(F.substring(F.md5(F.col(c)), 1, 8), 16, 10).cast("bigint")


def assign_by_region(stores: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Each store gets one warehouse of its own region (exact text), or of all warehouses
    when its region has none, picked by a stable hash of the store id.

    Pools are numbered from 0 in warehouse id order; the store takes member
    ``hash mod pool size``.  The lookup is an equi-join on (pool, member).
    """
    regional = warehouses.filter(F.col("region").isNotNull()).select(
        F.col("region").alias("pool_region"), "warehouse_id",
        (F.row_number().over(Window.partitionBy("region").orderBy("warehouse_id")) - 1).alias("member"),
        F.count(F.lit(1)).over(Window.partitionBy("region")).alias("pool_size"))
    everyone = warehouses.select(
        F.lit(None).cast("string").alias("pool_region"), "warehouse_id",
        (F.row_number().over(Window.orderBy("warehouse_id")) - 1).alias("member"),
        F.count(F.lit(1)).over(Window.partitionBy(F.lit(1))).alias("pool_size"))
    pools = regional.unionByName(everyone)
    sizes = pools.groupBy("pool_region").agg(F.max("pool_size").alias("pool_size"))
    total = everyone.agg(F.count(F.lit(1)).alias("_all"))
    s = (stores.select("store_id", "region")
         .join(sizes, stores["region"] == sizes["pool_region"], "left")
         .crossJoin(F.broadcast(total)))
    s = s.select("store_id", "pool_region",
                 F.coalesce(F.col("pool_size"), F.col("_all")).alias("_size"))
    s = s.withColumn("member", F.pmod(stable_bucket_hash("store_id"), F.col("_size")))
    p = pools.select(F.col("pool_region").alias("_pr"), F.col("member").alias("_m"), "warehouse_id")
    return (s.join(p, s["pool_region"].eqNullSafe(p["_pr"]) & (s["member"] == p["_m"]), "left")
            .select("store_id", "warehouse_id", "pool_region"))


def tier_suppliers(suppliers: DataFrame) -> DataFrame:
    """Tiers by rating rank with quotas of 20, 30, 35 and 15 percent (not equal tiles)."""
    order = Window.orderBy(F.desc_nulls_last("supplier_rating"), F.asc("supplier_id"))
    ranked = suppliers.select("supplier_id", "supplier_rating",
                              (F.row_number().over(order) - 1).cast("int").alias("rank_position"),
                              F.count(F.lit(1)).over(Window.partitionBy(F.lit(1))).alias("_n"))
    i, n = F.col("rank_position"), F.col("_n")
    tier = F.when(i < F.floor(F.lit(TIER_CUTS[0]) * n), TIERS[0])
    for cut, name in zip(TIER_CUTS[1:], TIERS[1:3]):
        tier = tier.when(i < F.floor(F.lit(cut) * n), name)
    return ranked.withColumn("tier", tier.otherwise(TIERS[3])).drop("_n")


def sourcing_shares(suppliers: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Each warehouse's purchase split over candidate suppliers in proportion to rating.

    Candidates are the suppliers of the warehouse's region (exact text), or all
    suppliers when there are none.  Negative and NULL ratings count as 0; when a
    warehouse's ratings sum to 0 the split is equal.  The highest share is
    preferred, ties to the lowest supplier id.
    """
    sup = suppliers.select("supplier_id", "supplier_region",
                           F.greatest(F.coalesce(F.col("supplier_rating"), F.lit(0.0)), F.lit(0.0)).alias("_r"))
    wh = warehouses.select("warehouse_id", "region")
    local = wh.join(sup, wh["region"] == sup["supplier_region"]).select("warehouse_id", "supplier_id", "_r")
    orphan = wh.join(sup, wh["region"] == sup["supplier_region"], "left_anti").select("warehouse_id")
    fallback = orphan.crossJoin(sup.select("supplier_id", "_r"))
    cands = local.unionByName(fallback)
    per_wh = Window.partitionBy("warehouse_id")
    total, count = F.sum("_r").over(per_wh), F.count(F.lit(1)).over(per_wh)
    shares = cands.withColumn("share", F.when(total > 0, F.col("_r") / total).otherwise(1.0 / count))
    best = Window.partitionBy("warehouse_id").orderBy(F.desc("share"), F.asc("supplier_id"))
    return shares.select("warehouse_id", "supplier_id", "share",
                         (F.row_number().over(best) == 1).alias("preferred"))


def supplier_terms(suppliers: DataFrame, strict: bool = False) -> DataFrame:
    """Planning lead time and target rates per supplier from its tier (unknown -> Average)."""
    known = F.col("performance_tier").isin(*TIERS)
    if strict:
        bad = suppliers.filter(~known | F.col("performance_tier").isNull()).limit(5).collect()
        if bad:
            raise ValueError(f"unknown performance tier for suppliers {[r['supplier_id'] for r in bad]}")
    tier = F.when(known, F.col("performance_tier")).otherwise(F.lit(FALLBACK_TIER))
    lead = _map_literal({t: planning_lead_time(t) for t in TIERS})
    fill = _map_literal({t: v[0] for t, v in TIER_TARGETS.items()})
    damage = _map_literal({t: v[1] for t, v in TIER_TARGETS.items()})
    late = _map_literal({t: v[2] for t, v in TIER_TARGETS.items()})
    return (suppliers.select("supplier_id", tier.alias("tier"))
            .select("supplier_id", "tier",
                    F.element_at(lead, F.col("tier")).cast("int").alias("lead_time_days"),
                    F.element_at(fill, F.col("tier")).cast("double").alias("target_fill_rate"),
                    F.element_at(damage, F.col("tier")).cast("double").alias("target_damage_rate"),
                    F.element_at(late, F.col("tier")).cast("double").alias("target_late_rate")))


def warehouse_lead_times(suppliers: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Each warehouse's preferred supplier and that supplier's planning lead time."""
    preferred = sourcing_shares(suppliers, warehouses).filter("preferred").select("warehouse_id", "supplier_id")
    return preferred.join(supplier_terms(suppliers).select("supplier_id", "lead_time_days"), "supplier_id")
