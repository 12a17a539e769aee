"""Dashboard datasets, headline KPIs and published portfolio figures.

Each function returns the table behind one chart or KPI tile. Inputs are the
vendor roll-up or summary (one row per vendor), the class summary, or the
brand rows. Global totals are one-row aggregates attached with a broadcast
of that single row; top-k views are ordered limits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyscope.functions.metrics import guarded_ratio, money, round_half_even
from supplyscope.operators.ranking import exact_quantiles
from supplyscope.operators.vendor import exact_sum

LABEL_LENGTH = 28
WORKING_CAPITAL_RATE = 0.10

PROFILE_METRICS: tuple[str, ...] = (
    "PerformanceScore", "AdjustedProfit", "AdjustedMarginPct", "StockTurnover", "AvgLeadDays", "Revenue",
)


def _vendor_last() -> Column:
    return F.asc_nulls_last("VendorNumber")


def _label() -> Column:
    return F.substring(F.col("VendorName"), 1, LABEL_LENGTH)


def portfolio_kpis(rollup: DataFrame) -> DataFrame:
    """Six headline figures over all vendors, rounded to cents, halves to even.

    The margin is 0 when total revenue is exactly 0; empty input gives
    zeros.
    """
    t = rollup.agg(
        F.count_distinct("VendorNumber").alias("vendor_count"),
        F.coalesce(F.sum("Revenue"), F.lit(0)).alias("rev"),
        F.coalesce(F.sum("PurchaseCost"), F.lit(0)).alias("cost"),
        F.coalesce(exact_sum("AdjustedProfit"), F.lit(0.0)).alias("ap"),
        F.coalesce(exact_sum("InventoryAtRisk"), F.lit(0.0)).alias("risk"),
    )
    margin = F.when(F.col("rev") != 0, F.col("ap") / F.col("rev").cast("double") * 100).otherwise(F.lit(0.0))
    return t.select(
        F.col("vendor_count").cast("bigint").alias("vendor_count"),
        round_half_even(F.col("rev")).alias("total_revenue"),
        round_half_even(F.col("cost")).alias("total_cost"),
        round_half_even(F.col("ap")).alias("total_adjusted_profit"),
        round_half_even(margin).alias("adjusted_margin_pct"),
        round_half_even(F.col("risk")).alias("inventory_at_risk"),
    )


def kpi_snapshot(summary: DataFrame) -> DataFrame:
    """Six unrounded (Metric, Value) rows for KPI tiles.

    The row labelled ``Gross Margin %`` holds the adjusted margin (adjusted
    profit over revenue), null when revenue is 0.
    """
    t = summary.agg(
        F.count_distinct("VendorNumber").cast("double").alias("Vendor Count"),
        F.sum("Revenue").cast("double").alias("Total Revenue"),
        F.sum("PurchaseCost").cast("double").alias("Total Purchase Cost"),
        exact_sum("AdjustedProfit").alias("Adjusted Profit"),
        F.sum("Revenue").alias("_rev"),
        exact_sum("InventoryAtRisk").alias("Inventory at Risk"),
    ).withColumn(
        "Gross Margin %",
        F.when(F.col("_rev") != 0, F.col("Adjusted Profit") / F.col("_rev").cast("double") * 100),
    )
    metrics = ["Vendor Count", "Total Revenue", "Total Purchase Cost", "Adjusted Profit", "Gross Margin %", "Inventory at Risk"]
    stacked = F.array(*[F.struct(F.lit(m).alias("Metric"), F.col(f"`{m}`").alias("Value")) for m in metrics])
    return t.select(F.explode(stacked).alias("kv")).select("kv.Metric", "kv.Value")


def spend_concentration(summary: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest vendors by purchase cost and the share of all cost they hold."""
    top = summary.orderBy(
        F.desc_nulls_last("PurchaseCost"),
        F.desc_nulls_last("PerformanceScore"),
        F.desc_nulls_last("AdjustedProfit"),
        _vendor_last(),
    ).limit(k)
    top_total = top.agg(F.sum("PurchaseCost").alias("_top"))
    all_total = summary.agg(F.sum("PurchaseCost").alias("_all"))
    share = top_total.crossJoin(all_total).select(
        (guarded_ratio(F.col("_top"), F.col("_all")) * 100).alias("Top10SharePct")
    )
    out = top.crossJoin(F.broadcast(share)).select(
        "VendorNumber", _label().alias("Label"), "PurchaseCost", "Top10SharePct", "PerformanceScore", "AdjustedProfit"
    )
    return out.orderBy(
        F.desc_nulls_last("PurchaseCost"),
        F.desc_nulls_last("PerformanceScore"),
        F.desc_nulls_last("AdjustedProfit"),
        _vendor_last(),
    ).select("VendorNumber", "Label", "PurchaseCost", "Top10SharePct")


def inventory_exposure_top(summary: DataFrame, k: int = 12) -> DataFrame:
    """The ``k`` vendors with the most inventory at risk."""
    top = summary.orderBy(
        F.desc_nulls_last("InventoryAtRisk"),
        F.desc_nulls_last("PerformanceScore"),
        F.desc_nulls_last("AdjustedProfit"),
        _vendor_last(),
    ).limit(k)
    return top.select("VendorNumber", "InventoryAtRisk")


def lead_time_vs_margin(summary: DataFrame) -> DataFrame:
    """Per vendor lead time against adjusted margin, with revenue and tier."""
    return summary.select("VendorNumber", "AvgLeadDays", "AdjustedMarginPct", "Revenue", "PerformanceTier")


def category_profit_pools(category_summary: DataFrame) -> DataFrame:
    """Revenue and adjusted profit per class, largest profit first."""
    return category_summary.select("Classification", "Revenue", "AdjustedProfit").orderBy(
        F.desc_nulls_last("AdjustedProfit"), F.asc_nulls_last("Classification")
    )


def score_leaderboard(summary: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` best-ranked vendors with score, profit, margin, turnover and tier."""
    top = summary.orderBy(
        F.asc_nulls_last("PerformanceRank"), F.desc_nulls_last("AdjustedProfit"), _vendor_last()
    ).limit(k)
    return top.select(
        "VendorNumber", "PerformanceRank", "PerformanceScore", "AdjustedProfit", "AdjustedMarginPct",
        "StockTurnover", "PerformanceTier",
    )


def cost_efficiency_matrix(summary: DataFrame) -> DataFrame:
    """Each vendor's cost share and adjusted margin, with the two portfolio medians.

    The medians split the plane into four quadrants; they are exact medians
    (mean of the two middle values for an even count).
    """
    cs = exact_quantiles(summary, "CostSharePct", {"MedianCostSharePct": 0.5})
    am = exact_quantiles(summary, "AdjustedMarginPct", {"MedianAdjustedMarginPct": 0.5})
    medians = cs.crossJoin(am)
    return summary.crossJoin(F.broadcast(medians)).select(
        "VendorNumber", "CostSharePct", "AdjustedMarginPct", "Revenue", "PerformanceTier",
        "MedianCostSharePct", "MedianAdjustedMarginPct",
    )


def mismatch_review(summary: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` vendors with the largest buying-selling mismatch."""
    top = summary.orderBy(
        F.desc_nulls_last("InventoryAtRisk"), F.desc_nulls_last("UnsoldQuantity"), _vendor_last()
    ).limit(k)
    return top.select(
        "VendorNumber", "PurchaseQuantity", "SalesQuantity", "UnsoldQuantity", "InventoryAtRisk", "SalesToPurchaseRatio"
    )


def weak_vendor_drilldown(rows: DataFrame, summary: DataFrame, vendors: int = 5, k: int = 20) -> DataFrame:
    """Brand rows of the lowest-profit vendors, ``k`` rows in total.

    The ``vendors`` lowest by vendor AdjustedProfit (ties: score descending,
    then vendor number) are picked with a top-k; that bounded set filters the
    brand rows through a broadcast semi join.
    """
    weakest = (
        summary.orderBy(
            F.asc_nulls_last("AdjustedProfit"), F.desc_nulls_last("PerformanceScore"), _vendor_last()
        )
        .limit(vendors)
        .select("VendorNumber")
    )
    picked = rows.join(F.broadcast(weakest), rows.VendorNumber.eqNullSafe(weakest.VendorNumber), "left_semi")
    return (
        picked.orderBy(
            _vendor_last(),
            F.asc_nulls_last("AdjustedProfit"),
            F.asc_nulls_last("Brand"),
            F.asc_nulls_last("Classification"),
        )
        .limit(k)
        .select(
            "VendorNumber", "Brand", "Classification", "Revenue", "PurchaseCost", "AdjustedProfit",
            "InventoryAtRisk", "AvgLeadDays",
        )
    )


def portfolio_overview(summary: DataFrame, k: int = 10) -> DataFrame:
    """Two ``k``-vendor panels in millions: top adjusted profit and top inventory at risk."""

    def panel(name: str, measure: str) -> DataFrame:
        top = summary.orderBy(
            F.desc_nulls_last(measure),
            F.desc_nulls_last("PerformanceScore"),
            F.desc_nulls_last("AdjustedProfit"),
            _vendor_last(),
        ).limit(k)
        return top.select(
            F.lit(name).alias("Panel"),
            "VendorNumber",
            (F.col(measure).cast("double") / 1_000_000).alias("ValueMillions"),
        )

    return panel("profit", "AdjustedProfit").unionByName(panel("risk", "InventoryAtRisk"))


def vendor_metric_profile(
    summary: DataFrame, metrics: tuple[str, ...] = PROFILE_METRICS
) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of vendor metrics.

    Metrics are stacked into (Metric, value) rows; the moments are one
    grouped aggregate and the quartiles come from exact positions per metric.
    """
    stacked = F.array(*[F.struct(F.lit(m).alias("Metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    long = summary.select(F.explode(stacked).alias("kv")).select("kv.Metric", "kv.value")
    moments = long.groupBy("Metric").agg(
        F.count("value").alias("count"),
        (F.sum(F.col("value").cast("decimal(30,10)")).cast("double") / F.count("value")).alias("mean"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    # Two-pass sample deviation: squared distances to the exact mean, summed
    # exactly, so the result does not depend on the order rows arrive in.
    # Distances are taken as parts of the metric's whole range, so no spread
    # of values overflows. One row per metric is broadcast back to the values.
    width = F.greatest(F.col("max") - F.col("min"), F.lit(1e-300))
    spread = (
        long.join(F.broadcast(moments.select("Metric", "mean", width.alias("_width"))), "Metric")
        .groupBy("Metric", "_width")
        .agg(F.sum(F.pow((F.col("value") - F.col("mean")) / F.col("_width"), 2).cast("decimal(28,18)")).cast("double").alias("_ss"))
    )
    quartiles = exact_quantiles(
        long, "value", {"p25": 0.25, "p50": 0.5, "p75": 0.75}, by=["Metric"]
    )
    out = moments.join(spread, "Metric", "left").join(quartiles, "Metric", "left")
    return out.select(
        "Metric",
        F.col("count").cast("bigint").alias("count"),
        "mean",
        F.when(F.col("count") >= 2, F.sqrt(F.col("_ss") / (F.col("count") - 1)) * F.col("_width")).alias("std"),
        "min", "p25", "p50", "p75", "max",
    )


def top_ten_revenue_share(rollup: DataFrame, k: int = 10) -> DataFrame:
    """Share of total revenue held by the ``k`` largest vendors by revenue."""
    top = rollup.orderBy(F.desc_nulls_last("Revenue"), _vendor_last()).limit(k).agg(F.sum("Revenue").alias("_top"))
    total = rollup.agg(F.sum("Revenue").alias("_all"))
    return top.crossJoin(total).select(
        (guarded_ratio(F.col("_top"), F.col("_all")) * 100).alias("Top10RevenueSharePct")
    )


def loss_making_vendor_count(rollup: DataFrame) -> DataFrame:
    """Vendors with negative adjusted profit, and all vendors."""
    return rollup.agg(
        F.count_if(F.col("AdjustedProfit") < 0).cast("bigint").alias("loss_making_vendors"),
        F.count(F.lit(1)).cast("bigint").alias("vendors"),
    )


def closing_stock_units(rollup: DataFrame) -> DataFrame:
    """Closing stock units attributed to vendors (through the price list's descriptions)."""
    return rollup.agg(money(F.coalesce(F.sum("EndingInventoryUnits"), F.lit(0))).alias("ClosingStockUnits"))


def working_capital_release(rollup: DataFrame, rate: float = WORKING_CAPITAL_RATE) -> DataFrame:
    """Cash freed by cutting inventory at risk by ``rate``."""
    t = rollup.agg(F.coalesce(exact_sum("InventoryAtRisk"), F.lit(0.0)).alias("InventoryAtRisk"))
    return t.select("InventoryAtRisk", (F.col("InventoryAtRisk") * F.lit(float(rate))).alias("WorkingCapitalRelease"))
