"""Product segments, stockout causes and mended sale keys on small rows built here."""

import datetime as dt
import random
import statistics

from shelfline.operators import demand, quarantine
from shelfline.operators.calendar import calendar_days


def day(n):
    return dt.date(2025, 1, 1) + dt.timedelta(days=n)


def test_segments_match_a_plain_loop(spark):
    rng = random.Random(1)
    products = [f"P{k:02}" for k in range(40)]
    sales = [(rng.choice(products[:k % 35 + 1]), day(rng.randrange(400)), rng.randint(1, 9), float(rng.randint(1, 500)))
             for k in range(900)] + [("unknown", day(900), 5, 1e6), ("P00", None, 5, 1e6)]
    got = demand.product_segments(
        spark.createDataFrame(sales, "product_id string, date date, quantity_sold int, sales_amount double"),
        spark.createDataFrame([(p,) for p in products], "product_id string"))
    used = [s for s in sales if s[0] in products and s[1]]
    months = lambda d: d.year * 12 + d.month
    low, high = min(months(s[1]) for s in used), max(months(s[1]) for s in used)
    revenue = {p: sum(s[3] for s in used if s[0] == p) for p in products}
    want, before, total = {}, 0.0, sum(revenue.values())
    for p in sorted(products, key=lambda p: (-revenue[p], p)):
        units = [sum(s[2] for s in used if s[0] == p and months(s[1]) == m) for m in range(low, high + 1)]
        variation = round(statistics.pstdev(units) / statistics.mean(units), 9) if any(units) else None
        abc = "A" if before < 0.8 * total else "B" if before < 0.95 * total else "C"
        xyz = "Z" if variation is None or variation > 1 else "X" if variation <= 0.5 else "Y"
        want[p] = (revenue[p], abc, variation, xyz)
        before += revenue[p]
    assert {r.product_id: (r.revenue, r.abc, r.variation and round(r.variation, 9), r.xyz) for r in got.collect()} == want
    assert {x[1] for x in want.values()} == set("ABC")


def test_only_certain_keys_are_mended(spark):
    when = dt.date(2025, 3, 4)
    rows = {  # badly written keys, made up for the test
        "fine": ("P1", "S1", 20250304, when), "blanks": (" p1\t", "s1 ", 20250304, when), "no day": ("P1", "S1", None, when),
        "two fit": ("P2", "S1", 20250304, when), "one of two": ("p2", "S1", 20250304, when), "unknown": ("P9", None, None, None),
        "no store": ("p1", None, 20250304, when), "out of range": ("P1", "S1", 19990101, dt.date(1999, 1, 1)), "wrong day": ("P1", "S1", 7, when)}
    got = quarantine.mend_keys(
        spark.createDataFrame([(k, *v) for k, v in rows.items()], "sale_id string, product_id string, store_id string, date_id int, date date"),
        spark.createDataFrame([("P1",), ("P1",), ("p2",), ("P2 ",)], "product_id string"),
        spark.createDataFrame([("S1",)], "store_id string"), calendar_days(spark))
    assert {r.sale_id: (r.product_id, r.store_id, r.date_id, r.outcome) for r in got.collect()} == {
        "fine": ("P1", "S1", 20250304, None), "blanks": ("P1", "S1", 20250304, "MENDED"), "no day": ("P1", "S1", 20250304, "MENDED"),
        "two fit": ("P2", "S1", 20250304, "product_id"), "one of two": ("p2", "S1", 20250304, None),
        "unknown": ("P9", None, None, "product_id"), "no store": ("P1", None, 20250304, "store_id"),
        "out of range": ("P1", "S1", 19990101, "date_id"), "wrong day": ("P1", "S1", 20250304, "MENDED")}
