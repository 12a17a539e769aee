"""Vendor grain: roll-up, scorecard, shares of total and the published summary.

The roll-up is a hash aggregation of the brand rows with map-side partial
sums, so a vendor holding a large share of all rows costs no more than any
other. Ratios are recomputed from the summed parts, never averaged.

The scorecard needs ranks over all vendors; they come from
``supplyscope.operators.ranking`` so no step runs in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyscope.functions.metrics import (
    TIER_EDGES,
    TOP_TIER,
    as_double,
    guarded_ratio,
    money,
    tier_from_score_numerator,
)
from supplyscope.operators.ranking import average_rank_numerator, dense_rank_desc, value_positions

# Sums above brand grain are exact: decimals stay decimal, and per-row
# doubles are fixed to ten decimals before summing so the total does not
# depend on the order partial sums arrive in.
EXACT_DOUBLE = "decimal(30,10)"

# Scorecard weights in percent, and whether the metric ranks descending
# (a smaller value ranks higher).
SCORE_WEIGHTS: dict[str, tuple[int, bool]] = {
    "AdjustedProfit": (35, False),
    "AdjustedMarginPct": (25, False),
    "StockTurnover": (15, False),
    "Revenue": (10, False),
    "AvgLeadDays": (10, True),
    "SellThroughRate": (5, False),
}

SUMMARY_COLUMNS: tuple[str, ...] = (
    "VendorNumber", "VendorName", "BrandCount", "CategoryCount", "PurchaseQuantity",
    "SalesQuantity", "PurchaseCost", "Revenue", "GrossProfit", "AllocatedFreight",
    "AdjustedProfit", "ExciseTax", "InventoryAtRisk", "UnsoldQuantity", "BeginningInventoryUnits",
    "EndingInventoryUnits", "InventoryChangeUnits", "EndingInventoryRetailValue",
    "PurchaseLineCount", "InvoiceCount", "AvgLeadDaysWeightedSum", "AvgLeadDaysWeight",
    "GrossMarginPct", "AdjustedMarginPct", "StockTurnover", "SellThroughRate",
    "SalesToPurchaseRatio", "AvgLeadDays", "RevenueSharePct", "CostSharePct",
    "PerformanceScore", "PerformanceRank", "PerformanceTier",
)


def exact_sum(c: str) -> Column:
    """Order-independent sum of a double column, returned as double."""
    return F.sum(F.col(c).cast(EXACT_DOUBLE)).cast("double")


def _freight_and_profit() -> tuple[Column, Column]:
    """The freight a vendor's summed rows bear, and the profit left after it."""
    spread = F.col("VendorNumber").isNotNull() & (F.col("PurchaseCost") > 0)
    freight = F.when(spread, as_double(F.col("FreightCost"))).otherwise(F.lit(0.0))
    return freight, as_double(F.col("Revenue") - F.col("PurchaseCost")) - freight


def vendor_totals(traded: DataFrame) -> DataFrame:
    """Revenue and PurchaseCost per vendor, from the keys bought or sold."""
    return traded.groupBy("VendorNumber").agg(
        money(F.sum("Revenue")).alias("Revenue"), money(F.sum("PurchaseCost")).alias("PurchaseCost")
    )


def vendor_profit(traded: DataFrame, vendor_freight: DataFrame) -> DataFrame:
    """Per vendor the roll-up's money, adjusted profit and margin, without prices or stock."""
    t, f = vendor_totals(traded).alias("t"), vendor_freight.alias("f")
    joined = t.join(f, F.col("t.VendorNumber").eqNullSafe(F.col("f.VendorNumber")), "left").select(
        "t.*", F.coalesce(F.col("f.FreightCost"), F.lit(0)).alias("FreightCost")
    )
    _, adjusted = _freight_and_profit()
    return joined.select(
        "VendorNumber",
        "Revenue",
        "PurchaseCost",
        adjusted.alias("AdjustedProfit"),
        (guarded_ratio(adjusted, F.col("Revenue")) * 100).alias("AdjustedMarginPct"),
    )


def vendor_stock(exposed: DataFrame) -> DataFrame:
    """Per vendor the roll-up's closing units and inventory at risk, without invoices."""
    return exposed.groupBy("VendorNumber").agg(
        money(F.sum("EndingInventoryUnits")).alias("EndingInventoryUnits"), exact_sum("InventoryAtRisk").alias("InventoryAtRisk")
    )


def vendor_rollup(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per vendor (null is a vendor), and per value of the columns ``by``, from the brand rows.

    Counts distinct brands and classes, sums money, units and stock, takes
    the vendor's invoice count once, and recomputes ratios from the sums.
    At vendor grain AllocatedFreight is the vendor's whole FreightCost when
    it was spread (non-null vendor with positive spend), else 0.
    """
    agg = rows.groupBy(*by, "VendorNumber").agg(
        F.count_distinct("Brand").alias("BrandCount"),
        F.count_distinct("Classification").alias("CategoryCount"),
        F.sum("PurchaseQuantity").alias("PurchaseQuantity"),
        F.sum("SalesQuantity").alias("SalesQuantity"),
        F.sum("PurchaseCost").alias("PurchaseCost"),
        F.sum("Revenue").alias("Revenue"),
        F.sum("ExciseTax").alias("ExciseTax"),
        exact_sum("InventoryAtRisk").alias("InventoryAtRisk"),
        F.sum("UnsoldQuantity").alias("UnsoldQuantity"),
        F.sum("BeginningInventoryUnits").alias("BeginningInventoryUnits"),
        F.sum("EndingInventoryUnits").alias("EndingInventoryUnits"),
        F.sum("EndingInventoryRetailValue").alias("EndingInventoryRetailValue"),
        F.sum("PurchaseLineCount").alias("PurchaseLineCount"),
        F.max("InvoiceCount").alias("InvoiceCount"),
        F.sum("LeadDaySum").alias("AvgLeadDaysWeightedSum"),
        F.sum("LeadDayCount").alias("AvgLeadDaysWeight"),
        F.max("FreightCost").alias("FreightCost"),
    )
    gross = F.col("Revenue") - F.col("PurchaseCost")
    freight, adjusted = _freight_and_profit()
    buy_or_hold = F.col("BeginningInventoryUnits") + F.col("PurchaseQuantity")

    def count(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return agg.select(
        *by,
        "VendorNumber",
        count("BrandCount"),
        count("CategoryCount"),
        money("PurchaseQuantity").alias("PurchaseQuantity"),
        money("SalesQuantity").alias("SalesQuantity"),
        money("PurchaseCost").alias("PurchaseCost"),
        money("Revenue").alias("Revenue"),
        money(gross).alias("GrossProfit"),
        freight.alias("AllocatedFreight"),
        adjusted.alias("AdjustedProfit"),
        money("ExciseTax").alias("ExciseTax"),
        "InventoryAtRisk",
        money("UnsoldQuantity").alias("UnsoldQuantity"),
        money("BeginningInventoryUnits").alias("BeginningInventoryUnits"),
        money("EndingInventoryUnits").alias("EndingInventoryUnits"),
        money(F.col("EndingInventoryUnits") - F.col("BeginningInventoryUnits")).alias("InventoryChangeUnits"),
        money("EndingInventoryRetailValue").alias("EndingInventoryRetailValue"),
        count("PurchaseLineCount"),
        count("InvoiceCount"),
        count("AvgLeadDaysWeightedSum"),
        count("AvgLeadDaysWeight"),
        (guarded_ratio(gross, F.col("Revenue")) * 100).alias("GrossMarginPct"),
        (guarded_ratio(adjusted, F.col("Revenue")) * 100).alias("AdjustedMarginPct"),
        guarded_ratio(F.col("SalesQuantity"), F.col("PurchaseQuantity")).alias("StockTurnover"),
        guarded_ratio(F.col("SalesQuantity"), buy_or_hold).alias("SellThroughRate"),
        guarded_ratio(F.col("Revenue"), F.col("PurchaseCost")).alias("SalesToPurchaseRatio"),
        guarded_ratio(F.col("AvgLeadDaysWeightedSum"), F.col("AvgLeadDaysWeight")).alias("AvgLeadDays"),
        money("FreightCost").alias("FreightCost"),
    )


def vendor_display_names(rows: DataFrame) -> DataFrame:
    """Each vendor's name from its top-revenue brand row.

    Ties go to the larger adjusted profit, then the smaller brand and class.
    The choice is a ``min_by`` over brand rows, which are already reduced.
    """
    order = F.struct(
        (-F.col("Revenue")).alias("r"),
        (-F.col("AdjustedProfit")).alias("p"),
        F.col("Brand").alias("b"),
        F.col("Classification").alias("c"),
    )
    return rows.groupBy("VendorNumber").agg(F.min_by("VendorName", order).alias("VendorName"))


def vendor_scorecard(
    rollup: DataFrame,
    weights: Mapping[str, tuple[int, bool]] | None = None,
    ranges: int | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Score, dense rank and tier of every vendor, within each value of the columns ``by``.

    A metric's percentile rank is the mean 1-based position of the vendor's
    tie group divided by the vendor count n. The score is 100 x the weighted
    sum of six such ranks. It is held exactly as an integer numerator
    ``S = sum(weight% x (2 x position sum))`` over ``2 n``, so equal scores
    are equal exactly, the rank is a dense rank of S, and tier edges are
    integer comparisons.

    Output: ``by``, VendorNumber, ScoreNumerator, VendorCount, PerformanceScore,
    PerformanceRank, PerformanceTier.
    """
    weights = dict(weights or SCORE_WEIGHTS)
    metric_values = F.array(
        *[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in weights]
    )
    long = rollup.select(*by, "VendorNumber", F.explode(metric_values).alias("m")).select(
        *by, "VendorNumber", F.col("m.metric").alias("metric"), F.col("m.value").alias("value")
    )
    pos = value_positions(long, "value", by=[*by, "metric"], ranges=ranges)
    asc = average_rank_numerator(descending=False)
    desc = average_rank_numerator(descending=True)
    term = F.lit(0)
    for metric, (w, descending) in weights.items():
        term = F.when(F.col("metric") == metric, F.lit(w) * (desc if descending else asc)).otherwise(term)
    contributions = pos.select(*by, "metric", "value", "n", term.alias("contribution"))
    scored = (
        long.join(contributions, [*by, "metric", "value"], "inner")
        .groupBy(*by, "VendorNumber")
        .agg(F.sum("contribution").alias("ScoreNumerator"), F.max("n").alias("VendorCount"))
    )
    ranks = value_positions(scored, "ScoreNumerator", by=by, ranges=ranges).select(
        *by, "ScoreNumerator", dense_rank_desc().alias("PerformanceRank")
    )
    out = scored.join(ranks, [*by, "ScoreNumerator"], "inner")
    return out.select(
        *by,
        "VendorNumber",
        F.col("ScoreNumerator").cast("bigint").alias("ScoreNumerator"),
        F.col("VendorCount").cast("bigint").alias("VendorCount"),
        (F.col("ScoreNumerator").cast("double") / (F.col("VendorCount") * 2).cast("double")).alias(
            "PerformanceScore"
        ),
        F.col("PerformanceRank").cast("bigint").alias("PerformanceRank"),
        tier_from_score_numerator(F.col("ScoreNumerator"), F.col("VendorCount"), TIER_EDGES, TOP_TIER).alias(
            "PerformanceTier"
        ),
    )


def with_shares(rollup: DataFrame) -> DataFrame:
    """Attach each vendor's percent of total revenue and of total purchase cost.

    Totals come from a global aggregate (one row) attached to every vendor;
    a share is 0 when its total is not positive.
    """
    totals = rollup.agg(
        F.sum("Revenue").alias("_total_revenue"), F.sum("PurchaseCost").alias("_total_cost")
    )
    return rollup.crossJoin(F.broadcast(totals)).select(
        *rollup.columns,
        (guarded_ratio(F.col("Revenue"), F.col("_total_revenue")) * 100).alias("RevenueSharePct"),
        (guarded_ratio(F.col("PurchaseCost"), F.col("_total_cost")) * 100).alias("CostSharePct"),
    )


def vendor_share_of_total(rollup: DataFrame) -> DataFrame:
    """Each vendor's money and its percent of both totals."""
    return with_shares(rollup).select("VendorNumber", "Revenue", "PurchaseCost", "RevenueSharePct", "CostSharePct")


def vendor_table(rows: DataFrame, rollup: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Every vendor column: roll-up, display name, shares of total and scorecard.

    All inputs are one row per vendor; the joins match null vendor numbers.
    """
    shares = vendor_share_of_total(rollup).select("VendorNumber", "RevenueSharePct", "CostSharePct")
    names = vendor_display_names(rows)
    r = rollup.alias("r")
    return (
        r.join(names.alias("n"), F.col("r.VendorNumber").eqNullSafe(F.col("n.VendorNumber")), "left")
        .join(shares.alias("s"), F.col("r.VendorNumber").eqNullSafe(F.col("s.VendorNumber")), "left")
        .join(scorecard.alias("c"), F.col("r.VendorNumber").eqNullSafe(F.col("c.VendorNumber")), "left")
        .select(
            "r.*",
            F.col("n.VendorName"),
            F.col("s.RevenueSharePct"),
            F.col("s.CostSharePct"),
            F.col("c.ScoreNumerator"),
            F.col("c.VendorCount"),
            F.col("c.PerformanceScore"),
            F.col("c.PerformanceRank"),
            F.col("c.PerformanceTier"),
        )
    )


def published_summary_order(df: DataFrame) -> DataFrame:
    """Sort for publication: PerformanceScore, AdjustedProfit descending."""
    return df.orderBy(
        F.desc_nulls_last("PerformanceScore"),
        F.desc_nulls_last("AdjustedProfit"),
        F.asc_nulls_last("VendorNumber"),
    )
