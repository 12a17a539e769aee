"""A tiny invented procurement case worked out by hand, through every output."""

import statistics

import pytest
from pyspark.sql import functions as F

from helpers import make_input, make_inputs
from supplyscope.operators import quality as QC
from supplyscope.operators import reconciliation as RC
from supplyscope.operators import rollups as R
from supplyscope.operators import summaries as S
from supplyscope.operators import vendor as V
from supplyscope.plans import dashboard as D
from supplyscope.plans import reports as Q
from supplyscope.plans.analytics import build_vendor_tables

# Purchase, sales, price, invoice and stock rows for three vendors, made up for the test.
PURCHASES = [
    (1, " Acme ", 10, "Gin", "1", "100", "2024-01-01", "2024-01-05", "10", "100"),
    (1, "Acme Ltd", 10, "Gin", "1", "101", "2024-01-10", "2024-01-08", "10", "100"),
    (1, "Acme Wines", 11, "Red", "2", "101", "2024-01-10", "2024-01-20", "5", "50"),
    (2, "Bolt", 20, "Rum", "1", None, "bad", "2024-01-03", "4", "80"),
    (2, "Bolt", 20, "Rum", "1", "200", "2024-01-01", "2024-01-03", "x", "x"),
]
SALES = [
    (1, "Acme Sales", 10, "Gin", "1", "18", "360", "3"),
    (1, "Acme Wines", 11, "Red", "2", "2", "40", "1"),
    (3, None, 30, "Port", "2", "1", "30", "0"),
]
PRICES = [
    (1, "Acme", 10, "Gin", "1", "20", "10", "750"),
    (3, "Cask", 30, "Port", "2", "30", "12", "Unknown"),
]
INVOICES = [(1, "Acme", "100", "100", "10"), (1, "Acme", "101", "150", "15"), (3, "Cask", "300", "0", "7")]
BEGIN = [(10, "Gin", "4", "20"), (30, "Port", "3", "30")]
END = [(10, "Gin", "6", "20"), (11, "Red", "9", "20"), (30, "Port", "2", "30")]


@pytest.fixture(scope="module")
def tables(spark):
    inputs = make_inputs(
        spark,
        purchases=PURCHASES,
        store_sales=SALES,
        purchase_prices=PRICES,
        vendor_invoices=INVOICES,
        begin_inventory=BEGIN,
        end_inventory=END,
    )
    return build_vendor_tables(inputs)


def test_brand_rows(tables):
    got = {
        (r.VendorNumber, r.Brand): r
        for r in tables.rows.select(
            "VendorNumber", "Brand", "VendorName", "PurchaseCost", "Revenue", "AllocatedFreight",
            "AdjustedProfit", "UnsoldQuantity", "InventoryAtRisk", "SellThroughRate", "AvgLeadDays",
            "PurchaseLineCount", "EndingInventoryUnits",
        ).collect()
    }
    assert len(got) == 4
    acme = got[(1, 10)]
    assert acme.VendorName == "Acme" and float(acme.PurchaseCost) == 200 and float(acme.Revenue) == 360
    assert acme.AllocatedFreight == pytest.approx(20) and acme.AdjustedProfit == pytest.approx(140)
    assert float(acme.UnsoldQuantity) == 6 and acme.InventoryAtRisk == pytest.approx(60)
    assert acme.SellThroughRate == pytest.approx(0.75) and acme.AvgLeadDays == pytest.approx(4)
    cask = got[(3, 30)]
    assert cask.VendorName == "Unknown" and cask.AllocatedFreight == 0 and cask.InventoryAtRisk == pytest.approx(24)
    assert cask.SellThroughRate == pytest.approx(1 / 3)
    wines = got[(1, 11)]
    assert float(wines.EndingInventoryUnits) == 0 and wines.InventoryAtRisk == pytest.approx(30)
    assert wines.AdjustedProfit == pytest.approx(-15) and wines.AvgLeadDays == pytest.approx(10)
    bolt = got[(2, 20)]
    assert bolt.PurchaseLineCount == 1 and bolt.InventoryAtRisk == pytest.approx(80) and bolt.AvgLeadDays == 2


def test_vendor_summary_scores_and_tiers(tables):
    got = {r.VendorNumber: r for r in tables.summary.collect()}
    acme, bolt, cask = got[1], got[2], got[3]
    assert acme.AdjustedProfit == pytest.approx(125) and acme.AdjustedMarginPct == pytest.approx(31.25)
    assert acme.StockTurnover == pytest.approx(0.8) and acme.AvgLeadDays == pytest.approx(7)
    assert acme.PerformanceScore == pytest.approx(85) and acme.PerformanceRank == 1
    assert acme.PerformanceTier == "High Impact"
    assert cask.PerformanceScore == pytest.approx(455 / 6) and cask.PerformanceTier == "Stable"
    assert cask.AdjustedMarginPct == 100 and cask.VendorName == "Unknown"
    assert bolt.PerformanceScore == pytest.approx(235 / 6) and bolt.PerformanceTier == "Watchlist"
    assert bolt.PerformanceRank == 3 and bolt.AdjustedMarginPct == 0


def test_class_and_tier_rollups(tables):
    cls = {r.Classification: r for r in R.category_performance_summary(tables.rows).collect()}
    assert float(cls["1"].PurchaseCost) == 280 and float(cls["1"].Revenue) == 360
    assert cls["1"].AdjustedProfit == pytest.approx(60) and cls["1"].InventoryAtRisk == pytest.approx(140)
    assert float(cls["2"].PurchaseCost) == 50 and cls["2"].AdjustedProfit == pytest.approx(15)
    tiers = R.vendor_tier_summary(tables.rollup, tables.scorecard).collect()
    assert [r.PerformanceTier for r in tiers][-1] == "Critical"
    critical = tiers[-1]
    assert critical.VendorCount == 0 and critical.AveragePerformanceScore is None
    assert float(critical.Revenue) == 0


def test_portfolio_kpis(tables):
    k = D.portfolio_kpis(tables.rollup).collect()[0]
    assert k.vendor_count == 3 and k.total_revenue == 430 and k.total_cost == 330
    assert k.total_adjusted_profit == 75 and k.adjusted_margin_pct == 17.44 and k.inventory_at_risk == 194


HIGH, STABLE, WATCH = "High Impact", "Stable", "Watchlist"

#: Every row and column of the ordered reports: vendor 1 earns 125 on 400, vendor 3 earns 30 on 30, vendor 2 sold nothing.
ORDERED = {
    "executive_kpis": (lambda t: Q.executive_kpis(t.summary), [(430, 330, 75, 17.44, 3)]),
    "vendor_scorecard_report": (
        lambda t: Q.vendor_scorecard_report(t.summary),
        [
            (1, 400, 250, 25, 125, 31.25, 90, 0.8, 7, 1, HIGH),
            (3, 30, 0, 0, 30, 100, 24, 0, 0, 2, STABLE),
            (2, 0, 80, 0, -80, 0, 80, 0, 2, 3, WATCH),
        ],
    ),
    "top_performers": (
        lambda t: Q.top_performers(t.summary),
        [(1, 400, 250, 125, 31.25, 85, 1, HIGH), (3, 30, 0, 30, 100, 75.83, 2, STABLE), (2, 0, 80, -80, 0, 39.17, 3, WATCH)],
    ),
    "commercial_review": (lambda t: Q.commercial_review(t.summary), [(3, 30, 0, 30, 100, 24, 0), (1, 400, 250, 125, 31.25, 90, 7)]),
    "cost_heavy_suppliers": (
        lambda t: Q.cost_heavy_suppliers(t.summary),
        [(1, 250, 75.76, 400, 93.02, 31.25), (2, 80, 24.24, 0, 0, 0), (3, 0, 0, 30, 6.98, 100)],
    ),
    "purchase_sales_imbalance": (
        lambda t: Q.purchase_sales_imbalance(t.summary),
        [(1, 25, 20, 9, 90, 1.6), (2, 4, 0, 4, 80, 0), (3, 0, 1, 2, 24, 0)],
    ),
    "category_contribution": (
        lambda t: Q.category_contribution(R.category_performance_summary(t.rows)),
        [("1", 2, 2, 360, 280, 60, 22.22), ("2", 2, 2, 70, 50, 15, 28.57)],
    ),
    "three_way_ranking": (
        lambda t: Q.three_way_ranking(t.summary),
        [(1, 400, 250, 125, 31.25, 1, 1, 2), (3, 30, 0, 30, 100, 2, 2, 1), (2, 0, 80, -80, 0, 3, 3, 3)],
    ),
    "spend_concentration": (
        lambda t: D.spend_concentration(t.summary), [(1, "Acme", 250, 100), (2, "Bolt", 80, 100), (3, "Unknown", 0, 100)]
    ),
    "spend_concentration of one vendor": (lambda t: D.spend_concentration(t.summary, 1), [(1, "Acme", 250, 250 / 3.3)]),
    "spend_concentration with a long name": (
        lambda t: D.spend_concentration(t.summary.withColumn("VendorName", F.lit("Acme Wines and Spirits of the North")), 1),
        [(1, "Acme Wines and Spirits of th", 250, 250 / 3.3)],
    ),
    "inventory_exposure_top": (lambda t: D.inventory_exposure_top(t.summary), [(1, 90), (2, 80), (3, 24)]),
    "category_profit_pools": (
        lambda t: D.category_profit_pools(R.category_performance_summary(t.rows)), [("1", 360, 60), ("2", 70, 15)]
    ),
    "score_leaderboard": (
        lambda t: D.score_leaderboard(t.summary),
        [(1, 1, 85, 125, 31.25, 0.8, HIGH), (3, 2, 455 / 6, 30, 100, 0, STABLE), (2, 3, 235 / 6, -80, 0, 0, WATCH)],
    ),
    "mismatch_review": (
        lambda t: D.mismatch_review(t.summary), [(1, 25, 20, 9, 90, 1.6), (2, 4, 0, 4, 80, 0), (3, 0, 1, 2, 24, 0)]
    ),
    "weak_vendor_drilldown": (
        lambda t: D.weak_vendor_drilldown(t.rows, t.summary),
        [
            (1, 11, "2", 40, 50, -15, 30, 10), (1, 10, "1", 360, 200, 140, 60, 4),
            (2, 20, "1", 0, 80, -80, 80, 2), (3, 30, "2", 30, 0, 30, 24, 0),
        ],
    ),
    "weak_vendor_drilldown of one vendor": (
        lambda t: D.weak_vendor_drilldown(t.rows, t.summary, vendors=1), [(2, 20, "1", 0, 80, -80, 80, 2)]
    ),
}

#: Reports without an order.
UNORDERED = {
    "kpi_snapshot": (
        lambda t: D.kpi_snapshot(t.summary),
        [
            ("Vendor Count", 3), ("Total Revenue", 430), ("Total Purchase Cost", 330), ("Adjusted Profit", 75),
            ("Gross Margin %", 7500 / 430), ("Inventory at Risk", 194),
        ],
    ),
    "lead_time_vs_margin": (
        lambda t: D.lead_time_vs_margin(t.summary), [(1, 7, 31.25, 400, HIGH), (2, 2, 0, 0, WATCH), (3, 0, 100, 30, STABLE)]
    ),
    "cost_efficiency_matrix": (
        lambda t: D.cost_efficiency_matrix(t.summary),
        [
            (1, 250 / 3.3, 31.25, 400, HIGH, 80 / 3.3, 31.25), (2, 80 / 3.3, 0, 0, WATCH, 80 / 3.3, 31.25),
            (3, 0, 100, 30, STABLE, 80 / 3.3, 31.25),
        ],
    ),
    "portfolio_overview": (
        lambda t: D.portfolio_overview(t.summary),
        [
            ("profit", 1, 0.000125), ("profit", 2, -0.00008), ("profit", 3, 0.00003),
            ("risk", 1, 0.00009), ("risk", 2, 0.00008), ("risk", 3, 0.000024),
        ],
    ),
    "top_ten_revenue_share": (lambda t: D.top_ten_revenue_share(t.rollup), [(100,)]),
    "top_ten_revenue_share of one vendor": (lambda t: D.top_ten_revenue_share(t.rollup, 1), [(400 / 4.3,)]),
    "loss_making_vendor_count": (lambda t: D.loss_making_vendor_count(t.rollup), [(1, 3)]),
    "closing_stock_units": (lambda t: D.closing_stock_units(t.rollup), [(8,)]),
    "working_capital_release": (lambda t: D.working_capital_release(t.rollup), [(194, 19.4)]),
    "vendor_share_of_total": (
        lambda t: V.vendor_share_of_total(t.rollup),
        [(1, 400, 250, 400 / 4.3, 250 / 3.3), (2, 0, 80, 0, 80 / 3.3), (3, 30, 0, 30 / 4.3, 0)],
    ),
    "vendor_category_performance": (
        lambda t: R.vendor_category_performance(t.rows),
        [
            (1, "1", "Acme", 1, 200, 360, 160, 140, 60, 6, 4, 1, 400 / 9, 350 / 9, 4),
            (1, "2", "Acme Wines", 1, 50, 40, -10, -15, 30, 0, 10, 1, -25, -37.5, 10),
            (2, "1", "Bolt", 1, 80, 0, -80, -80, 80, 0, 2, 1, 0, 0, 2),
            (3, "2", "Unknown", 1, 0, 30, 30, 30, 24, 2, 0, 0, 100, 100, 0),
        ],
    ),
}


def values(row):
    return tuple(v if v is None or isinstance(v, str) else float(v) for v in row)


def same(got, expected):
    assert len(got) == len(expected)
    for row, want in zip(got, expected):
        assert values(row) == tuple(w if w is None or isinstance(w, str) else pytest.approx(w, abs=1e-12) for w in want)


@pytest.mark.parametrize("name", ORDERED)
def test_ordered_report(tables, name):
    report, expected = ORDERED[name]
    same(report(tables).collect(), expected)


@pytest.mark.parametrize("name", UNORDERED)
def test_unordered_report(tables, name):
    report, expected = UNORDERED[name]
    same(sorted(report(tables).collect(), key=lambda r: values(r)[:2]), sorted(expected, key=lambda r: values(r)[:2]))


def test_metric_profile(tables):
    metrics = {
        "PerformanceScore": (85, 235 / 6, 455 / 6), "AdjustedProfit": (125, -80, 30), "AdjustedMarginPct": (31.25, 0, 100),
        "StockTurnover": (0.8, 0, 0), "AvgLeadDays": (7, 2, 0), "Revenue": (400, 0, 30),
    }
    expected = []
    for name, held in sorted(metrics.items()):
        low, mid, high = sorted(held)
        expected.append((name, 3, sum(held) / 3, statistics.stdev(held), low, (low + mid) / 2, mid, (mid + high) / 2, high))
    got = sorted(D.vendor_metric_profile(tables.summary).collect())
    assert [r[:2] for r in got] == [e[:2] for e in expected]
    for row, want in zip(got, expected):
        assert row[2:] == pytest.approx(want[2:], abs=1e-8)


def test_reconciliations(spark):
    i = make_inputs(spark, purchases=PURCHASES, store_sales=SALES, purchase_prices=PRICES, vendor_invoices=INVOICES, begin_inventory=BEGIN, end_inventory=END)
    orders = RC.invoice_purchase_reconciliation(i["purchases"], i["vendor_invoices"]).orderBy("PONumber").collect()
    same(
        [r[:1] + r[2:] for r in orders],
        [(1, 100, 100, 10, "match"), (1, 150, 150, 15, "match"), (2, 0, 0, 0, "no_invoice"), (3, 0, 0, 7, "no_lines")],
    )
    keys = RC.purchase_sales_key_coverage(i["purchases"], i["store_sales"], i["purchase_prices"])
    same(keys.orderBy("VendorNumber").collect(), [(1, 2, 0, 0, 1), (2, 0, 1, 0, 1), (3, 0, 0, 1, 0)])
    lead = RC.vendor_lead_time_profile(i["purchases"]).orderBy("VendorNumber").collect()
    same(lead, [(1, 2, 1, 7, 4, 7, 10), (2, 1, 1, 2, 2, 2, 2)])
    rates = RC.freight_rate_by_vendor(S.vendor_freight(i["vendor_invoices"])).orderBy("VendorNumber").collect()
    same(rates, [(1, 25, 250, 10), (3, 7, 0, None)])
    same(RC.price_list_markup(S.price_reference(i["purchase_prices"])).orderBy("Brand").collect(), [(1, 10, "1", 20, 10, 50), (3, 30, "2", 30, 12, 60)])
    names = QC.vendor_name_conflicts(*(i[t] for t in ("purchases", "store_sales", "purchase_prices", "vendor_invoices")))
    same(names.orderBy("VendorNumber").collect(), [(1, 4, 8), (3, 2, 3)])


def test_stock_under_another_description(spark):
    i = make_inputs(spark, purchases=PURCHASES, store_sales=SALES, begin_inventory=BEGIN, end_inventory=END)
    prices = make_input(spark, "purchase_prices", [(1, "Acme", 10, "Dry Gin", "1", "20", "10", "750"), PRICES[1]])
    stock = S.stock_reconciliation(i["begin_inventory"], i["end_inventory"])
    missed = RC.unmatched_stock_descriptions(i["purchases"], i["store_sales"], S.price_reference(prices), stock)
    same(missed.collect(), [(1, 10, "1", "Dry Gin", 1, 6)])


def test_no_python_udf_in_plans(tables):
    plan = tables.summary._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
