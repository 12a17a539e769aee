"""Classes, lead time shifts, stock names, vendor exits and replenishment against plain loops over made-up lines."""

import random
from collections import defaultdict
from datetime import date, timedelta

import pytest

from helpers import rows_of
from supplyscope import jobs
from supplyscope.operators import summaries as S
from supplyscope.operators.buying import vendor_exit_impact
from supplyscope.operators.concentration import spend_revenue_classes
from supplyscope.operators.lead_time import lead_time_shifts
from supplyscope.operators.replenishment import store_replenishment_plan
from supplyscope.operators.stock_names import stock_description_repair, with_repaired_descriptions

BOUGHT = "VendorNumber long, Brand long, Quantity string, Dollars string"
SOLD = "VendorNo long, Brand long, SalesDollars string"


def last(*values):
    return tuple((v is None, v or 0) for v in values)


def test_spend_and_revenue_classes(spark):
    rng = random.Random(1)
    keys = [(v, b) for v in (None, 1, 2, 3) for b in (None, 1, 2, 3, 4, 5)]
    bought = [(*rng.choice(keys), "1", str(rng.choice([-20, 5, 5, 10, 400]))) for _ in range(80)]
    sold = [(*rng.choice(keys), str(rng.choice([-3, 0, 7, 7, 90]))) for _ in range(60)]
    sums = defaultdict(lambda: [0, 0])
    for v, b, _, d in bought:
        sums[v, b][0] += int(d)
    for v, b, r in sold:
        sums[v, b][1] += int(r)
    want = {k: [] for k in sums}
    for m in (0, 1):
        total, before = sum(max(0, s[m]) for s in sums.values()), 0
        for k in sorted(sums, key=lambda k: (-sums[k][m], last(*k))):
            now = before + max(0, sums[k][m])
            want[k] += [sums[k][m], pytest.approx(100 * now / total), "A" if 100 * before < 80 * total else "B" if 100 * before < 95 * total else "C"]
            before = now
    got = spend_revenue_classes(spark.createDataFrame(bought, BOUGHT), spark.createDataFrame(sold, SOLD).repartition(5)).collect()
    assert {(r.VendorNumber, r.Brand): [float(x) if i % 3 == 0 else x for i, x in enumerate(r[2:])] for r in got} == want
    none = spend_revenue_classes(spark.createDataFrame([(1, 1, "1", "-5")], BOUGHT), spark.createDataFrame([], SOLD)).collect()
    assert tuple(none[0]) == (1, 1, -5, 0, "C", 0, 0, "C")


def test_lead_time_shifts(spark):
    start = date(2025, 1, 1)
    lines, leads = [], defaultdict(list)
    for vendor, shift in ((1, 6), (2, 0), (3, -3)):
        for k in range(60):
            lead = 10 + k % 3 + (shift if k >= 35 else 0)
            day = start + timedelta(days=2 * k)
            leads[vendor].append((day, lead))
            lines.append((vendor, f"{vendor}-{k}", str(day), str(day + timedelta(days=lead))))
            lines.append((vendor, f"{vendor}-{k}", f"{day + timedelta(days=1)} 08:00:00", str(day)))  # a later line of the order
    lines += [(1, "", "2025-01-01", "2025-12-01"), (None, "9", "2025-01-01", "2025-12-01"), (1, "x", "2025-05-01", None), (4, "y", "2025-05-01", "2025-05-09")]
    got = {r.VendorNumber: r for r in lead_time_shifts(spark.createDataFrame(lines, "VendorNumber long, PONumber string, PODate string, ReceivingDate string")).collect()}
    assert set(got) == {1, 2, 3}

    def squares(part):
        mean = sum(part) / len(part)
        return sum((x - mean) ** 2 for x in part)

    for vendor, known in leads.items():
        splits = [(round(squares([x for _, x in known[:k]]) + squares([x for _, x in known[k:]]), 6), known[k][0]) for k in range(10, 51)]
        assert got[vendor].ShiftDay == min(splits)[1]
    shifted = start + timedelta(days=70)
    assert (got[1].ShiftDay, got[1].OrdersBefore, got[1].OrdersAfter, got[1].Shifted) == (shifted, 35, 25, True)
    assert got[3].Shifted and got[3].LeadAfter < got[3].LeadBefore and not got[2].Shifted


def test_stock_goes_to_the_closest_description(spark):
    stock = spark.createDataFrame(
        [(1, "OLD  tom gin", 5, 6), (1, "Old Tom Gni", 1, 2), (1, "Old Tom Gin", 3, 3), (1, "Port", 9, 9), (2, "Rum", 1, 1), (3, "ab", 4, 4)],
        "Brand long, Description string, b int, e int",
    ).selectExpr("Brand", "Description", "cast(b as decimal(38,4)) BeginningInventoryUnits", "cast(e as decimal(38,4)) EndingInventoryUnits")
    prices = spark.createDataFrame([(1, "Old Tom Gin"), (1, "Old Tom Gin"), (1, "Sloe Gin"), (3, "ac"), (3, "aa"), (3, "abcd")], "Brand long, Description string")
    found = stock_description_repair(stock, prices)
    assert {(r.StockDescription, r.PriceDescription, r.Distance) for r in found.collect()} == {
        ("OLD  tom gin", "Old Tom Gin", 0), ("Old Tom Gni", "Old Tom Gin", 2), ("Port", None, 7), ("ab", None, 1),
    }
    merged = {(r.Brand, r.Description): (r[2], r[3]) for r in with_repaired_descriptions(stock, found).collect()}
    assert merged == {(1, "Old Tom Gin"): (9, 11), (1, "Port"): (9, 9), (2, "Rum"): (1, 1), (3, "ab"): (4, 4)}


def test_repaired_stock_counts_in_exposure(spark, small_dir):
    plain, repaired = (jobs.brand_inventory_exposure(spark, small_dir, r).agg({"EndingInventoryUnits": "sum"}).first()[0] for r in (False, True))
    assert repaired > plain > 0


def test_vendor_exits(spark):
    bought = [(1, 10, "10", "100"), (1, 11, "5", "50"), (2, 10, "1", "8"), (2, 12, "x", "9"), (None, 10, "1", "1"), (1, None, "1", "4")]
    sold = [(1, 10, "200"), (1, 11, "90"), (3, 12, "30"), (None, 11, "5")]
    prices = [(1, 10, "9"), (2, 10, "8"), (2, 10, "10"), (3, 10, "12"), (1, 11, "7"), (None, 11, "1"), (2, 12, "0"), (1, 12, "3")]
    got = vendor_exit_impact(
        spark.createDataFrame(bought, BOUGHT), spark.createDataFrame(sold, SOLD), spark.createDataFrame(prices, "VendorNumber long, Brand long, PurchasePrice string")
    )
    assert rows_of(got) == [(1, 2, 1, 90, 54, -10, -26), (2, 0, 1, 0, 0, 1, -1), (3, 0, 1, 0, 0, 0, 0)]


def test_replenishment_matches_unit_by_unit(spark):
    rng = random.Random(2)
    sold = [(s, b, str(rng.randint(-1, 6)), f"2025-12-{rng.randint(1, 31):02d}") for b in (1, 2, 3, None) for s in range(9) for _ in range(2)]
    held = [(s, b, str(rng.randint(-2, 9 * (b or 1) % 10))) for b in (1, 2, 3, None) for s in range(8)]
    want = defaultdict(int)
    for b in (1, 2, 3):
        over = {}
        for s in range(9):
            target = sum(int(q) for x, y, q, d in sold if (x, y) == (s, b) and d >= "2025-12-04")
            over[s] = max(0, sum(int(q) for x, y, q in held if (x, y) == (s, b))) - max(0, target)
        givers = [s for s in over for _ in range(max(0, over[s]))]
        takers = [s for s in over for _ in range(max(0, -over[s]))]
        for i, to in enumerate(takers):
            want[b, givers[i] if i < len(givers) else None, to] += 1
    plan = store_replenishment_plan(
        spark.createDataFrame([(1, 1, "4", "10"), (1, 2, "0", "3")], BOUGHT),
        spark.createDataFrame(sold, "Store int, Brand long, SalesQuantity string, SalesDate string").selectExpr("Store", "Brand", "SalesQuantity", "cast(SalesDate as timestamp_ntz) SalesDate"),
        spark.createDataFrame(held, "Store int, Brand long, onHand string"),
    ).collect()
    assert {(r.Brand, r.FromStore, r.ToStore): int(r.Units) for r in plan} == want and len(plan) == len(want)
    assert all(r.Value == (2.5 * float(r.Units) if r.Brand == 1 else 0) for r in plan)


def test_real_tables_keep_the_laws(spark, small_dir):
    classes = jobs.spend_revenue_classes(spark, small_dir)
    top = classes.orderBy("PurchaseCost", ascending=False).first()
    assert top.CostClass == "A" and S.KEY[:2] == tuple(classes.columns[:2])
    assert jobs.vendor_exit_impact(spark, small_dir).count() > 0 and jobs.store_replenishment_plan(spark, small_dir).where("Units <= 0").count() == 0
    assert jobs.lead_time_shifts(spark, small_dir).where("OrdersBefore < 10 or OrdersAfter < 10").count() == 0
