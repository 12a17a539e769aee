"""Cost-optimisation reports over the published vendor and class tables.

Each report is a small DataFrame function of the vendor summary (or the
class summary). Money and ratios are rounded to cents with halves away from
zero; a ``Top-N`` report is an ordered limit that Spark runs as a per-task
top-k followed by a single small merge. Every sort ends with the table key,
so ties never depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyscope.functions.metrics import round_half_away
from supplyscope.operators.ranking import dense_rank_desc, value_positions
from supplyscope.operators.vendor import exact_sum


def _r(c: str, places: int = 2) -> Column:
    return round_half_away(F.col(c), places)


def _vendor_last() -> Column:
    return F.asc_nulls_last("VendorNumber")


def executive_kpis(summary: DataFrame) -> DataFrame:
    """One row of portfolio totals: revenue, cost, adjusted profit, margin, vendors.

    The margin is null when total revenue is 0 (a negative total still
    divides).
    """
    totals = summary.agg(
        F.sum("Revenue").alias("rev"),
        F.sum("PurchaseCost").alias("cost"),
        exact_sum("AdjustedProfit").alias("ap"),
        F.count_distinct("VendorNumber").alias("vendor_count"),
    )
    margin = F.when(F.col("rev") != 0, F.col("ap") * 100 / F.col("rev").cast("double"))
    return totals.select(
        round_half_away(F.col("rev")).alias("total_revenue"),
        round_half_away(F.col("cost")).alias("total_procurement_cost"),
        round_half_away(F.col("ap")).alias("total_adjusted_profit"),
        round_half_away(margin).alias("adjusted_margin_pct"),
        F.col("vendor_count").cast("bigint").alias("vendor_count"),
    )


def vendor_scorecard_report(summary: DataFrame) -> DataFrame:
    """Every vendor with rounded money and ratios, rank and tier.

    Ordered by AdjustedProfit descending, then rounded revenue descending.
    """
    out = summary.select(
        "VendorNumber",
        _r("Revenue").alias("revenue"),
        _r("PurchaseCost").alias("purchase_cost"),
        _r("AllocatedFreight").alias("allocated_freight"),
        _r("AdjustedProfit").alias("adjusted_profit"),
        _r("AdjustedMarginPct").alias("adjusted_margin_pct"),
        _r("InventoryAtRisk").alias("inventory_at_risk"),
        _r("StockTurnover").alias("stock_turnover"),
        _r("AvgLeadDays").alias("avg_lead_days"),
        "PerformanceRank",
        "PerformanceTier",
        F.col("AdjustedProfit").alias("_ap"),
    )
    return out.orderBy(F.desc_nulls_last("_ap"), F.desc_nulls_last("revenue"), _vendor_last()).drop("_ap")


def top_performers(summary: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-ranked vendors (rank ascending, then profit descending)."""
    top = summary.orderBy(
        F.asc_nulls_last("PerformanceRank"), F.desc_nulls_last("AdjustedProfit"), _vendor_last()
    ).limit(k)
    return top.select(
        "VendorNumber",
        _r("Revenue").alias("revenue"),
        _r("PurchaseCost").alias("purchase_cost"),
        _r("AdjustedProfit").alias("adjusted_profit"),
        _r("AdjustedMarginPct").alias("adjusted_margin_pct"),
        _r("PerformanceScore").alias("performance_score"),
        "PerformanceRank",
        "PerformanceTier",
    )


def commercial_review(summary: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` selling vendors that lose the most after freight."""
    top = (
        summary.where(F.col("Revenue") > 0)
        .orderBy(F.asc_nulls_last("AdjustedProfit"), F.desc_nulls_last("InventoryAtRisk"), _vendor_last())
        .limit(k)
    )
    return top.select(
        "VendorNumber",
        _r("Revenue").alias("revenue"),
        _r("PurchaseCost").alias("purchase_cost"),
        _r("AdjustedProfit").alias("adjusted_profit"),
        _r("AdjustedMarginPct").alias("adjusted_margin_pct"),
        _r("InventoryAtRisk").alias("inventory_at_risk"),
        _r("AvgLeadDays").alias("avg_lead_days"),
    )


def cost_heavy_suppliers(summary: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vendors with the largest purchase cost, with shares and margin."""
    top = summary.orderBy(F.desc_nulls_last("PurchaseCost"), _vendor_last()).limit(k)
    return top.select(
        "VendorNumber",
        _r("PurchaseCost").alias("purchase_cost"),
        _r("CostSharePct").alias("cost_share_pct"),
        _r("Revenue").alias("revenue"),
        _r("RevenueSharePct").alias("revenue_share_pct"),
        _r("AdjustedMarginPct").alias("adjusted_margin_pct"),
    )


def purchase_sales_imbalance(summary: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vendors with the most inventory at risk, with units bought, sold, unsold."""
    top = summary.orderBy(
        F.desc_nulls_last("InventoryAtRisk"), F.desc_nulls_last("UnsoldQuantity"), _vendor_last()
    ).limit(k)
    return top.select(
        "VendorNumber",
        _r("PurchaseQuantity", 0).alias("purchased_units"),
        _r("SalesQuantity", 0).alias("sold_units"),
        _r("UnsoldQuantity", 0).alias("unsold_units"),
        _r("InventoryAtRisk").alias("inventory_at_risk"),
        _r("SalesToPurchaseRatio").alias("sales_to_purchase_ratio"),
    )


def category_contribution(category_summary: DataFrame) -> DataFrame:
    """Per class: vendor and brand counts, rounded money and gross margin."""
    out = category_summary.select(
        "Classification",
        "VendorCount",
        "BrandCount",
        _r("Revenue").alias("revenue"),
        _r("PurchaseCost").alias("purchase_cost"),
        _r("AdjustedProfit").alias("adjusted_profit"),
        _r("GrossMarginPct").alias("gross_margin_pct"),
        F.col("AdjustedProfit").alias("_ap"),
    )
    return out.orderBy(
        F.desc_nulls_last("_ap"), F.desc_nulls_last("revenue"), F.asc_nulls_last("Classification")
    ).drop("_ap")


def three_way_ranking(summary: DataFrame, k: int = 15) -> DataFrame:
    """Dense ranks by adjusted profit, revenue and margin; the first ``k`` by profit rank.

    Each rank is computed from distinct-value positions, spread over the
    cluster rather than in one ordered window.
    """
    ranked = summary.select(
        "VendorNumber", "Revenue", "PurchaseCost", "AdjustedProfit", "AdjustedMarginPct",
        F.col("AdjustedProfit").cast("double").alias("_p"),
        F.col("Revenue").cast("double").alias("_r"),
        F.col("AdjustedMarginPct").cast("double").alias("_m"),
    )
    for col, name in (("_p", "profit_rank"), ("_r", "revenue_rank"), ("_m", "margin_rank")):
        pos = value_positions(ranked, col).select(col, dense_rank_desc().alias(name))
        ranked = ranked.join(pos, col, "left")
    top = ranked.orderBy(
        F.asc_nulls_last("profit_rank"), F.asc_nulls_last("revenue_rank"), _vendor_last()
    ).limit(k)
    return top.select(
        "VendorNumber",
        _r("Revenue").alias("revenue"),
        _r("PurchaseCost").alias("purchase_cost"),
        _r("AdjustedProfit").alias("adjusted_profit"),
        _r("AdjustedMarginPct").alias("adjusted_margin_pct"),
        F.col("profit_rank").cast("bigint").alias("profit_rank"),
        F.col("revenue_rank").cast("bigint").alias("revenue_rank"),
        F.col("margin_rank").cast("bigint").alias("margin_rank"),
    )
