"""Semantic traps of the business rules, one small case each."""

import pytest
from pyspark.sql import functions as F

from helpers import make_input, make_inputs, rows_of
from supplyscope.operators import summaries as S
from supplyscope.plans.analytics import build_vendor_tables


def test_stock_matches_price_description_and_repeats_per_vendor(spark):
    # Made up for the test: brand 10 is priced under vendors 1 and 2; brand 11's price spelling
    # differs from the stock spelling.
    inputs = make_inputs(
        spark,
        purchases=[
            (1, "A", 10, "Gin", "1", "1", "2024-01-01", "2024-01-02", "1", "10"),
            (2, "B", 10, "Gin", "1", "2", "2024-01-01", "2024-01-02", "1", "10"),
            (1, "A", 11, "Rum Dark", "1", "3", "2024-01-01", "2024-01-02", "1", "10"),
        ],
        purchase_prices=[
            (1, "A", 10, "Gin", "1", "5", "4", "750"),
            (2, "B", 10, "Gin", "1", "5", "4", "750"),
            (1, "A", 11, "Dark Rum", "1", "5", "4", "750"),
        ],
        end_inventory=[(10, "Gin", "7", "5"), (11, "Rum Dark", "9", "5")],
    )
    rows = build_vendor_tables(inputs).rows
    got = {(r.VendorNumber, r.Brand): float(r.EndingInventoryUnits) for r in rows.collect()}
    assert got == {(1, 10): 7.0, (2, 10): 7.0, (1, 11): 0.0}


def test_null_vendor_is_one_row_without_freight(spark):
    inputs = make_inputs(
        spark,
        purchases=[(None, "X", 5, "Gin", "1", "9", "2024-01-01", "2024-01-02", "2", "20")],
        store_sales=[(None, "X", 5, "Gin", "1", "1", "30", "0")],
        vendor_invoices=[(None, "X", "9", "20", "4")],
    )
    rows = build_vendor_tables(inputs).rows.collect()
    assert len(rows) == 1
    assert rows[0].VendorNumber is None and rows[0].AllocatedFreight == 0.0
    assert float(rows[0].FreightCost) == 4


def test_invoice_count_is_per_vendor_not_per_brand(spark):
    inputs = make_inputs(
        spark,
        purchases=[
            (1, "A", 10, "Gin", "1", "1", "2024-01-01", "2024-01-02", "1", "10"),
            (1, "A", 11, "Rum", "1", "2", "2024-01-01", "2024-01-02", "1", "10"),
        ],
        vendor_invoices=[(1, "A", "1", "10", "1"), (1, "A", "2", "10", "1"), (1, "A", "3", "10", "1"), (1, "A", "3", "10", "1")],
    )
    vt = build_vendor_tables(inputs)
    r = vt.rollup.collect()[0]
    assert r.InvoiceCount == 3
    assert r.AllocatedFreight == pytest.approx(4.0)


def test_first_blank_name_reads_unknown_and_classes_default(spark):
    purchases = make_input(
        spark,
        "purchases",
        [
            (1, " ", 10, "Gin", "\t", "1", "2024-01-01", "2024-01-02", "1", "1"),
            (1, "Zed", 10, "Gin", None, "1", "2024-01-01", "2024-01-02", "1", "1"),
        ],
    )
    r = S.purchase_summary(purchases).collect()
    assert len(r) == 1 and r[0].Classification == "Unclassified" and r[0].VendorName == "Unknown"


def test_tier_edges_are_right_closed(spark):
    from supplyscope.functions.metrics import tier_from_score_numerator

    # Scores of exactly 35, 60, 80 and 100 with n = 1 (numerator = 2 x score).
    df = spark.createDataFrame([(70,), (120,), (160,), (200,), (71,)], "s long")
    got = [r[0] for r in df.select(tier_from_score_numerator(F.col("s"), F.lit(1))).collect()]
    assert got == ["Critical", "Watchlist", "Stable", "High Impact", "Watchlist"]


def test_average_percentile_rank_with_ties(spark):
    rollup = spark.createDataFrame(
        [(i, float(v)) for i, v in enumerate([10, 20, 20, 30])], "VendorNumber long, AdjustedProfit double"
    )
    from supplyscope.operators.ranking import average_rank_numerator, value_positions

    pos = value_positions(rollup, "AdjustedProfit").select(
        "AdjustedProfit",
        (average_rank_numerator(False) / (2 * F.col("n"))).alias("asc"),
        (average_rank_numerator(True) / (2 * F.col("n"))).alias("desc"),
    )
    got = {r.AdjustedProfit: (r.asc, r.desc) for r in pos.collect()}
    assert got == {10.0: (0.25, 1.0), 20.0: (0.625, 0.625), 30.0: (1.0, 0.25)}


def test_negative_revenue_gives_zero_margin(spark):
    inputs = make_inputs(spark, store_sales=[(1, "A", 10, "Gin", "1", "-2", "-40", "0")])
    r = build_vendor_tables(inputs).summary.collect()[0]
    assert r.AdjustedMarginPct == 0.0 and r.GrossMarginPct == 0.0


def test_empty_inputs_give_four_empty_tiers(spark):
    from supplyscope.operators.rollups import vendor_tier_summary
    from supplyscope.plans.dashboard import portfolio_kpis

    vt = build_vendor_tables(make_inputs(spark))
    tiers = vendor_tier_summary(vt.rollup, vt.scorecard).collect()
    assert sorted(r.PerformanceTier for r in tiers) == ["Critical", "High Impact", "Stable", "Watchlist"]
    assert all(r.VendorCount == 0 and r.AveragePerformanceScore is None for r in tiers)
    k = portfolio_kpis(vt.rollup).collect()[0]
    assert (k.vendor_count, k.total_revenue, k.adjusted_margin_pct) == (0, 0.0, 0.0)


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    from supplyscope.jobs import raw_inputs

    base = raw_inputs(spark, small_dir)
    one = {t: df.coalesce(1) for t, df in base.items()}
    many = {t: df.repartition(16) for t, df in base.items()}
    a = build_vendor_tables(one).summary
    b = build_vendor_tables(many).summary
    assert rows_of(a, 9) == rows_of(b, 9)
