"""One job per query: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding the raw inputs as ``<table>.parquet``, or
several such folders separated by commas, searched in order.
Each job reads only the inputs it needs, runs the operators and returns a
DataFrame with the query's documented columns. Jobs that reuse the brand or
vendor tables build them through :mod:`supplyscope.plans.analytics`, which
checkpoints the shared intermediate results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.operators import brand as B
from supplyscope.operators import buying as BU
from supplyscope.operators import concentration as CO
from supplyscope.operators import forecast as FC
from supplyscope.operators import graph as G
from supplyscope.operators import lead_time as L
from supplyscope.operators import monthly as M
from supplyscope.operators import quality as QC
from supplyscope.operators import reconciliation as RC
from supplyscope.operators import replenishment as RP
from supplyscope.operators import rollups as R
from supplyscope.operators import segments as SG
from supplyscope.operators import sketches as SK
from supplyscope.operators import stock_flow as SF
from supplyscope.operators import stock_names as SN
from supplyscope.operators import summaries as S
from supplyscope.operators import trend as T
from supplyscope.operators import vendor as V
from supplyscope.operators import watchlist as W
from supplyscope.plans import dashboard as D
from supplyscope.plans import refresh as P
from supplyscope.plans import reports as Q
from supplyscope.plans.analytics import VendorTables, build_brand_rows, build_vendor_tables
from supplyscope.session import materialize, work_folder
from supplyscope.plans.typed_tables import MONTH_OF, typed_table_totals, write_typed_tables
from supplyscope.sources.inputs import INPUT_TABLES, first_available_input
from supplyscope.streaming import summaries as ST
from supplyscope.streaming.totals import keep_totals, read_totals


def _folders(data_dir: str) -> list[str]:
    """The folders that ``data_dir`` names, separated by commas, in the order they are searched."""
    return [folder.strip() for folder in data_dir.split(",") if folder.strip()]


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return first_available_input(spark, table, _folders(data_dir), keep_order=(table == "purchase_prices"))


def raw_inputs(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The six raw inputs of ``data_dir`` (``parquet`` or ``csv``), read by column name and checked."""
    return {t: first_available_input(spark, t, _folders(data_dir), fmt=fmt, keep_order=(t == "purchase_prices")) for t in INPUT_TABLES}


def _vendor_tables(spark: SparkSession, data_dir: str) -> VendorTables:
    return build_vendor_tables(raw_inputs(spark, data_dir))


def _brand_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_brand_rows(raw_inputs(spark, data_dir))


def _traded_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and sales joined per key: all that reports on money alone need."""
    return B.brand_profitability(
        S.purchase_summary(_read(spark, data_dir, "purchases")),
        S.sales_summary(_read(spark, data_dir, "store_sales")),
    )


def _keys_with_freight(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = materialize(_traded_keys(spark, data_dir), "brand_profitability")
    return B.with_freight_allocation(rows, S.vendor_freight(_read(spark, data_dir, "vendor_invoices")))


def _keys_with_stock(spark: SparkSession, data_dir: str, repair_descriptions: bool = False) -> DataFrame:
    prices = S.price_reference(_read(spark, data_dir, "purchase_prices"))
    stock = S.stock_reconciliation(_read(spark, data_dir, "begin_inventory"), _read(spark, data_dir, "end_inventory"))
    if repair_descriptions:
        stock = materialize(stock, "stock")
        stock = SN.with_repaired_descriptions(stock, SN.stock_description_repair(stock, prices))
    return B.with_stock_exposure(B.with_price_reference(_traded_keys(spark, data_dir), prices), stock)


def _vendor_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.vendor_profit(_traded_keys(spark, data_dir), S.vendor_freight(_read(spark, data_dir, "vendor_invoices")))


def _vendor_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.vendor_stock(_keys_with_stock(spark, data_dir))


# ---------------------------------------------------------------- summaries


def purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase lines reduced to one row per vendor, brand and class."""
    return S.purchase_summary(_read(spark, data_dir, "purchases"))


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines reduced to one row per vendor, brand and class."""
    return S.sales_summary(_read(spark, data_dir, "store_sales"))


def price_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reference prices and volume per key of the supplier price list."""
    return S.price_reference(_read(spark, data_dir, "purchase_prices"))


def vendor_freight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoiced freight, invoice value and distinct orders per vendor."""
    return S.vendor_freight(_read(spark, data_dir, "vendor_invoices"))


def stock_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening and closing stock matched by brand and description."""
    return S.stock_reconciliation(_read(spark, data_dir, "begin_inventory"), _read(spark, data_dir, "end_inventory"))


# ---------------------------------------------------------------- brand grain


def brand_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and sales joined per key with gross profit and unit metrics."""
    rows = _traded_keys(spark, data_dir)
    return rows.select(
        *B.KEY, "PurchaseQuantity", "SalesQuantity", "PurchaseCost", "Revenue", "ExciseTax", "GrossProfit",
        "GrossMarginPct", "AvgUnitCost", "AvgUnitRevenue", "StockTurnover", "SalesToPurchaseRatio",
    )


def brand_freight_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor freight spread over brand rows by purchase cost."""
    rows = _keys_with_freight(spark, data_dir)
    return rows.select(
        *B.KEY, "PurchaseCost", "Revenue", "FreightCost", "AllocatedFreight", "AdjustedProfit", "AdjustedMarginPct"
    )


def freight_allocation_by_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freight spread by purchased units, and how that moves profit between brands."""
    return B.freight_allocation_by_quantity(_keys_with_freight(spark, data_dir))


def vendor_brand_margin_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly adjusted margin per vendor and brand, with the slope of the vendor's margin."""
    monthly = T.monthly_trade(_read(spark, data_dir, "purchases"), _read(spark, data_dir, "store_sales"))
    freight = S.vendor_freight(_read(spark, data_dir, "vendor_invoices"))
    return T.vendor_brand_margin_trend(materialize(monthly, "monthly_trade"), freight)


def brand_inventory_exposure(spark: SparkSession, data_dir: str, repair_descriptions: bool = False) -> DataFrame:
    """Store stock attached per key through the price list, valued as inventory at risk.

    With ``repair_descriptions`` stock counts under the closest description of its brand.
    """
    rows = _keys_with_stock(spark, data_dir, repair_descriptions)
    return rows.select(
        *B.KEY, "BeginningInventoryUnits", "EndingInventoryUnits", "UnsoldQuantity", "InventoryAtRisk", "SellThroughRate"
    )


def vendor_brand_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published 37-column vendor-brand-class table."""
    rows = _brand_rows(spark, data_dir)
    return B.published_brand_order(B.vendor_brand_performance(rows))


# ---------------------------------------------------------------- vendor grain


def vendor_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand rows rolled up per vendor with ratios recomputed from sums."""
    vt = _vendor_tables(spark, data_dir)
    return vt.rollup.select(
        "VendorNumber", "BrandCount", "CategoryCount", "PurchaseQuantity", "SalesQuantity", "PurchaseCost",
        "Revenue", "AllocatedFreight", "AdjustedProfit", "InventoryAtRisk", "EndingInventoryUnits",
        "InvoiceCount", "AvgLeadDays", "AdjustedMarginPct", "StockTurnover", "SellThroughRate",
    )


def vendor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted percentile-rank score, dense rank and tier per vendor."""
    vt = _vendor_tables(spark, data_dir)
    return vt.scorecard.select("VendorNumber", "PerformanceScore", "PerformanceRank", "PerformanceTier")


def vendor_share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vendor's percent of total revenue and purchase cost."""
    totals = materialize(V.vendor_totals(_traded_keys(spark, data_dir)), "vendor_totals")
    return V.vendor_share_of_total(totals)


def vendor_performance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published 33-column vendor summary."""
    vt = _vendor_tables(spark, data_dir)
    return V.published_summary_order(vt.summary)


def vendor_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 riskiest vendors with risk score and reason."""
    vt = _vendor_tables(spark, data_dir)
    thresholds = W.inventory_risk_thresholds(vt.rollup)
    return W.vendor_watchlist(vt.summary, thresholds).select(
        "VendorNumber", "RiskScore", "WatchlistReason", "InventoryAtRisk", "AdjustedProfit", "PerformanceTier"
    )


def vendor_category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand rows rolled up per vendor and class."""
    rows = _brand_rows(spark, data_dir)
    out = R.vendor_category_performance(rows)
    return out.orderBy(
        F.desc_nulls_last("AdjustedProfit"), F.desc_nulls_last("Revenue"),
        F.asc_nulls_last("VendorNumber"), F.asc_nulls_last("Classification"),
    ).drop("VendorName")


def category_performance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per product class."""
    rows = _brand_rows(spark, data_dir)
    return R.category_performance_summary(rows).orderBy(
        F.desc_nulls_last("AdjustedProfit"), F.asc_nulls_last("Classification")
    )


def vendor_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four tier rows: vendor count, sums and mean score."""
    vt = _vendor_tables(spark, data_dir)
    return R.vendor_tier_summary(vt.rollup, vt.scorecard)


def inventory_risk_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact p75 and p90 of vendor inventory at risk."""
    return W.inventory_risk_thresholds(materialize(_vendor_stock(spark, data_dir), "vendor_stock"))


# ---------------------------------------------------------------- reports


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portfolio totals report: revenue, procurement cost, adjusted profit, margin and vendor count."""
    return Q.executive_kpis(_vendor_profit(spark, data_dir))


def vendor_scorecard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vendor with rounded money and ratios, rank and tier, by adjusted profit."""
    return Q.vendor_scorecard_report(_vendor_tables(spark, data_dir).summary)


def top_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-ranked vendors with rounded money, margin and score."""
    return Q.top_performers(_vendor_tables(spark, data_dir).summary)


def commercial_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten selling vendors that lose the most after freight."""
    return Q.commercial_review(_vendor_tables(spark, data_dir).summary)


def cost_heavy_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vendors with the largest purchase cost, with cost and revenue shares."""
    return Q.cost_heavy_suppliers(V.with_shares(materialize(_vendor_profit(spark, data_dir), "vendor_profit")))


def purchase_sales_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vendors with the most inventory at risk, with units bought, sold and unsold."""
    return Q.purchase_sales_imbalance(_vendor_tables(spark, data_dir).summary)


def category_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product class: vendor and brand counts with rounded money and gross margin."""
    rows = _keys_with_freight(spark, data_dir)
    return Q.category_contribution(R.category_performance_summary(rows, with_stock=False))


def three_way_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense ranks by adjusted profit, revenue and margin; the top 15 by profit rank."""
    return Q.three_way_ranking(materialize(_vendor_profit(spark, data_dir), "vendor_profit"))


def monthly_vendor_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score, tier and risk of every vendor at each month's end."""
    tables = ("purchases", "store_sales", "purchase_prices", "vendor_invoices", "begin_inventory")
    return M.monthly_vendor_review(*(_read(spark, data_dir, t) for t in tables))


# ---------------------------------------------------------------- dashboard and figures


def portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six headline portfolio figures rounded to cents."""
    return D.portfolio_kpis(_vendor_tables(spark, data_dir).rollup)


def kpi_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six unrounded portfolio metrics as (Metric, Value) rows."""
    return D.kpi_snapshot(_vendor_tables(spark, data_dir).summary)


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest vendors by purchase cost and their joint share of all cost."""
    return D.spend_concentration(_vendor_tables(spark, data_dir).summary)


def inventory_exposure_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve vendors with the most inventory at risk."""
    return D.inventory_exposure_top(_vendor_tables(spark, data_dir).summary)


def lead_time_vs_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vendor lead time, adjusted margin, revenue and tier."""
    return D.lead_time_vs_margin(_vendor_tables(spark, data_dir).summary)


def category_profit_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and adjusted profit per product class, largest profit first."""
    rows = _keys_with_freight(spark, data_dir)
    return D.category_profit_pools(R.category_performance_summary(rows, with_stock=False))


def score_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen best-ranked vendors with score, profit, margin, turnover and tier."""
    return D.score_leaderboard(_vendor_tables(spark, data_dir).summary)


def cost_efficiency_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor cost share and adjusted margin against the two portfolio medians."""
    vt = _vendor_tables(spark, data_dir)
    return D.cost_efficiency_matrix(vt.summary)


def mismatch_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen vendors with the largest buying-selling mismatch."""
    return D.mismatch_review(_vendor_tables(spark, data_dir).summary)


def weak_vendor_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand rows of the five lowest-profit vendors, twenty rows in total."""
    vt = _vendor_tables(spark, data_dir)
    return D.weak_vendor_drilldown(vt.rows, vt.summary)


def portfolio_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two ten-vendor panels in millions: top adjusted profit and top inventory at risk."""
    return D.portfolio_overview(_vendor_tables(spark, data_dir).summary)


def vendor_metric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive statistics of six vendor metrics across all vendors."""
    vt = _vendor_tables(spark, data_dir)
    return D.vendor_metric_profile(vt.summary)


def top_ten_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of total revenue held by the ten largest vendors."""
    totals = materialize(V.vendor_totals(_traded_keys(spark, data_dir)), "vendor_totals")
    return D.top_ten_revenue_share(totals)


def loss_making_vendor_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendors with negative adjusted profit, and all vendors."""
    return D.loss_making_vendor_count(_vendor_profit(spark, data_dir))


def closing_stock_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closing stock units attributed to vendors."""
    return D.closing_stock_units(_vendor_stock(spark, data_dir))


def working_capital_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash a ten percent cut of inventory at risk would free."""
    return D.working_capital_release(_vendor_stock(spark, data_dir))


# ---------------------------------------------------------------- publishing and SQL


def vendor_performance_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh of the six published tables, kept in the warehouse; their row counts."""
    out_dir = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/supplyscope_published"
    return P.refresh_vendor_tables(spark, raw_inputs(spark, data_dir), out_dir)


# ---------------------------------------------------------------- data quality and reconciliation


def raw_input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per input column: rows, null or blank values and unparseable values."""
    inputs = {t: first_available_input(spark, t, _folders(data_dir)) for t in INPUT_TABLES}
    return QC.raw_input_quality_report(inputs)


def typed_monthly_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, sales and invoices written as typed tables by month; lines, lost values and sums per month."""
    store = work_folder(spark, "typed_tables")
    write_typed_tables(spark, store, {t: _read(spark, data_dir, t) for t in MONTH_OF})
    return typed_table_totals(spark, store)


def repeated_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly repeated rows in each raw input."""
    inputs = {t: first_available_input(spark, t, _folders(data_dir)) for t in INPUT_TABLES}
    return QC.repeated_row_report(inputs)


def vendor_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendors whose cleaned names disagree across rows and tables."""
    return QC.vendor_name_conflicts(
        _read(spark, data_dir, "purchases"),
        _read(spark, data_dir, "store_sales"),
        first_available_input(spark, "purchase_prices", _folders(data_dir)),
        _read(spark, data_dir, "vendor_invoices"),
    )


def invoice_purchase_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoiced value against purchase-line value per order, with a status."""
    return RC.invoice_purchase_reconciliation(_read(spark, data_dir, "purchases"), _read(spark, data_dir, "vendor_invoices"))


def purchase_sales_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys bought only, sold only, both, and without a price entry, per vendor."""
    return RC.purchase_sales_key_coverage(
        _read(spark, data_dir, "purchases"), _read(spark, data_dir, "store_sales"), first_available_input(spark, "purchase_prices", _folders(data_dir))
    )


def unmatched_stock_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced keys whose price description misses the stock of a stocked brand."""
    return RC.unmatched_stock_descriptions(
        _read(spark, data_dir, "purchases"),
        _read(spark, data_dir, "store_sales"),
        S.price_reference(_read(spark, data_dir, "purchase_prices")),
        S.stock_reconciliation(_read(spark, data_dir, "begin_inventory"), _read(spark, data_dir, "end_inventory")),
    )


def vendor_lead_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lead-time lines and their distribution per vendor."""
    return RC.vendor_lead_time_profile(_read(spark, data_dir, "purchases"))


def freight_rate_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freight as a percent of invoiced value per vendor."""
    return RC.freight_rate_by_vendor(S.vendor_freight(_read(spark, data_dir, "vendor_invoices")))


def price_list_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """List markup between reference retail and purchase price per key."""
    return RC.price_list_markup(S.price_reference(_read(spark, data_dir, "purchase_prices")))


# ---------------------------------------------------------------- sketches, graph and segments


def approx_brands_per_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct brands each vendor sells (HyperLogLog++)."""
    return SK.approx_brands_per_vendor(_read(spark, data_dir, "store_sales"))


def approx_inventory_risk_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p75 and p90 of vendor inventory at risk."""
    return SK.approx_inventory_risk_quantiles(_vendor_stock(spark, data_dir))


def approx_top_revenue_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vendors with the largest sales revenue."""
    return SK.approx_top_revenue_vendors(_read(spark, data_dir, "store_sales"))


def vendor_brand_overlap_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendors linked, directly or through others, by listing the same brand."""
    return G.connected_vendor_groups(first_available_input(spark, "purchase_prices", _folders(data_dir)))


def vendor_segment_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commercial segments of vendors from k-means on their scorecard metrics."""
    return SG.vendor_segments(_vendor_tables(spark, data_dir).summary)


# ---------------------------------------------------------------- streaming
#
# Each job reads what has arrived and returns the current totals. Given the
# same ``state_dir`` again, it goes on where it stopped and reads only new
# files; without one it starts from the first file.


def _run_stream(spark: SparkSession, name: str, lines: DataFrame, summary_of, keys: Sequence[str], state_dir: str | None) -> DataFrame:
    work = state_dir or work_folder(spark, f"streams/{name}")
    keep_totals(lines, summary_of, keys, f"{work}/totals", f"{work}/progress").awaitTermination()
    totals = read_totals(spark, f"{work}/totals", keys)
    return spark.createDataFrame([], summary_of(spark.createDataFrame([], lines.schema)).schema) if totals is None else totals


def streaming_sales_summary(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The per-key sales summary maintained from store sales read as a stream."""
    sales = ST.stream_input(spark, data_dir, "store_sales")
    return ST.in_money(_run_stream(spark, "sales_summary", sales, ST.running_sales_summary, S.KEY, state_dir))


def streaming_purchase_summary(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The per-key purchase summary maintained from purchase lines read as a stream."""
    purchases = ST.stream_input(spark, data_dir, "purchases")
    return ST.in_money(_run_stream(spark, "purchase_summary", purchases, ST.running_purchase_summary, S.KEY, state_dir))


def streaming_daily_vendor_revenue(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Daily revenue, units and lines per vendor from the sales stream."""
    sales = ST.stream_input(spark, data_dir, "store_sales")
    return ST.in_money(_run_stream(spark, "daily_vendor_revenue", sales, ST.daily_vendor_revenue, ["VendorNumber", "SaleDay"], state_dir))


def streaming_vendor_freight(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Vendor freight, invoice value and distinct orders from invoices read as a stream."""
    invoices = ST.stream_input(spark, data_dir, "vendor_invoices")
    return ST.freight_by_vendor(_run_stream(spark, "vendor_freight", invoices, ST.freight_partials, ["VendorNumber", "PONumber"], state_dir))


def live_vendor_profit(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Each vendor's profit after freight while purchases, sales and invoices arrive as streams."""
    lines = ST.trade_lines(*(ST.stream_input(spark, data_dir, t) for t in ("purchases", "store_sales", "vendor_invoices")))
    return ST.live_vendor_profit(_run_stream(spark, "vendor_profit", lines, ST.running_vendor_money, ["VendorNumber"], state_dir))


# ---------------------------------------------------------------- stock and buying


def store_stock_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted closing stock per store and brand against what receipts and sales leave."""
    tables = ("purchases", "store_sales", "begin_inventory", "end_inventory")
    return SF.store_stock_variance(*(_read(spark, data_dir, t) for t in tables))


def closing_stock_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closing stock per store and brand by the day it was received."""
    return SF.closing_stock_ageing(_read(spark, data_dir, "purchases"), _read(spark, data_dir, "end_inventory"))


def purchase_price_overspend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid cost per vendor and brand against list prices."""
    return BU.purchase_price_overspend(_read(spark, data_dir, "purchases"), _read(spark, data_dir, "purchase_prices"))


def vendor_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily unit sales per vendor for the next four weeks, with a test on the last four."""
    return FC.vendor_demand_forecast(_read(spark, data_dir, "store_sales"))


def spend_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class A, B or C of every vendor's brands by cumulative share of spend and of revenue."""
    return CO.spend_revenue_classes(_read(spark, data_dir, "purchases"), _read(spark, data_dir, "store_sales"))


def lead_time_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day from which each vendor delivers slower or faster than before."""
    return L.lead_time_shifts(_read(spark, data_dir, "purchases"))


def stock_description_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock spelled differently from the price list, with the description it belongs to."""
    stock = S.stock_reconciliation(_read(spark, data_dir, "begin_inventory"), _read(spark, data_dir, "end_inventory"))
    prices = S.price_reference(_read(spark, data_dir, "purchase_prices"))
    return SN.stock_description_repair(materialize(stock, "stock"), materialize(prices, "price_reference"))


def vendor_exit_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """What dropping each vendor would do to gross profit."""
    return BU.vendor_exit_impact(*(_read(spark, data_dir, t) for t in ("purchases", "store_sales", "purchase_prices")))


def store_replenishment_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock to move between stores and to buy for the next four weeks."""
    return RP.store_replenishment_plan(*(_read(spark, data_dir, t) for t in ("purchases", "store_sales", "end_inventory")))
