"""Margin trend and freight rules worked out by hand, and which inputs each report reads."""

from datetime import date, datetime

import pytest

from helpers import make_input, make_inputs
from supplyscope import jobs
from supplyscope.operators import brand as B
from supplyscope.operators import summaries as S
from supplyscope.operators import trend as T


def purchase(vendor, brand, day, units, dollars):
    return (vendor, "V", brand, "D", "1", "100", day, day, units, dollars)


def test_margin_trend(spark):
    # Made-up lines: vendor 1 sells at margins of 50, 40 and 30 percent from January to March.
    purchases = make_input(spark, "purchases", [
        purchase(1, 10, "2025-01-05", "1", "40"),
        purchase(1, 10, "2025-02-05", "1", "50"),
        purchase(1, 11, "2025-03-05", "1", "60"),
        purchase(None, 10, "bad", "1", "5"),
    ])
    sales = spark.createDataFrame(
        [
            (1, 10, "100", datetime(2025, 1, 31, 23, 0)),
            (1, 10, "100", datetime(2025, 2, 1)),
            (1, 10, "100", datetime(2025, 3, 9)),
            (2, 20, "10", datetime(2025, 3, 9)),
            (None, 10, "20", None),
        ],
        "VendorNo long, Brand long, SalesDollars string, SalesDate timestamp_ntz",
    )
    invoices = make_input(spark, "vendor_invoices", [(1, "V", "100", "150", "30"), (None, "V", "9", "5", "7")])
    got = {
        (r.VendorNumber, r.Brand, r.Month): r
        for r in T.vendor_brand_margin_trend(T.monthly_trade(purchases, sales), S.vendor_freight(invoices)).collect()
    }
    assert len(got) == 6
    january, march, bought = (got[1, b, date(2025, m, 1)] for b, m in ((10, 1), (10, 3), (11, 3)))
    assert january.AllocatedFreight == pytest.approx(8) and january.AdjustedMarginPct == pytest.approx(52)
    assert march.AdjustedProfit == 100 and march.VendorMarginPct == pytest.approx(28)
    assert bought.AdjustedProfit == pytest.approx(-72) and bought.AdjustedMarginPct == 0
    assert {r.VendorMarginSlope for k, r in got.items() if k[0] == 1} == {-12.0}
    assert got[2, 20, date(2025, 3, 1)].VendorMarginSlope is None
    undated = got[None, 10, None]
    assert undated.AllocatedFreight == 0 and undated.AdjustedMarginPct == pytest.approx(75) and undated.VendorMarginSlope is None


def test_freight_by_units_moves_profit_between_brands(spark):
    inputs = make_inputs(
        spark,
        purchases=[purchase(1, 10, "2025-01-05", "30", "100"), purchase(1, 11, "2025-01-05", "10", "300"), purchase(None, 12, "x", "5", "5")],
        vendor_invoices=[(1, "V", "100", "400", "40")],
    )
    traded = B.brand_profitability(S.purchase_summary(inputs["purchases"]), S.sales_summary(inputs["store_sales"]))
    rows = B.freight_allocation_by_quantity(B.with_freight_allocation(traded, S.vendor_freight(inputs["vendor_invoices"])))
    got = {r.Brand: (r.FreightByUnits, r.AdjustedProfitByCost, r.AdjustedProfitByUnits, r.ProfitShift) for r in rows.collect()}
    assert got == {10: (30, -110, -130, -20), 11: (10, -330, -310, 20), 12: (0, -5, -5, 0)}


TRADE = {"purchases", "store_sales"}
STOCK = {"purchase_prices", "begin_inventory", "end_inventory"}


@pytest.mark.parametrize(
    "names, needed",
    [
        (["vendor_share_of_total", "top_ten_revenue_share"], TRADE),
        (
            ["executive_kpis", "cost_heavy_suppliers", "three_way_ranking", "category_contribution", "category_profit_pools", "loss_making_vendor_count"],
            TRADE | {"vendor_invoices"},
        ),
        (["closing_stock_units", "working_capital_release", "inventory_risk_thresholds", "approx_inventory_risk_quantiles"], TRADE | STOCK),
    ],
)
def test_reports_read_only_the_inputs_they_need(spark, small_dir, monkeypatch, names, needed):
    real, read = jobs.first_available_input, set()
    monkeypatch.setattr(jobs, "first_available_input", lambda s, table, folders, **more: read.add(table) or real(s, table, folders, **more))
    for name in names:
        read.clear()
        getattr(jobs, name)(spark, small_dir)
        assert read == needed, name
