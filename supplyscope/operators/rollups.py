"""Roll-ups of the brand rows by vendor and class, by class, and by tier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyscope.functions.metrics import TIER_ORDER, as_double, guarded_ratio, money
from supplyscope.operators.vendor import exact_sum


def vendor_category_performance(rows: DataFrame) -> DataFrame:
    """One row per (VendorNumber, Classification) of the brand rows.

    Sums cost, revenue, profits, risk, closing units and the lead-time
    weights; margins and lead days are recomputed from the sums. The name is
    that of the group's top-revenue row.
    """
    order = F.struct(
        (-F.col("Revenue")).alias("r"), (-F.col("AdjustedProfit")).alias("p"), F.col("Brand").alias("b")
    )
    agg = rows.groupBy("VendorNumber", "Classification").agg(
        F.min_by("VendorName", order).alias("VendorName"),
        F.count_distinct("Brand").alias("BrandCount"),
        F.sum("PurchaseCost").alias("PurchaseCost"),
        F.sum("Revenue").alias("Revenue"),
        exact_sum("AllocatedFreight").alias("_freight"),
        exact_sum("InventoryAtRisk").alias("InventoryAtRisk"),
        F.sum("EndingInventoryUnits").alias("EndingInventoryUnits"),
        F.sum("LeadDaySum").alias("AvgLeadDaysWeightedSum"),
        F.sum("LeadDayCount").alias("AvgLeadDaysWeight"),
    )
    gross = F.col("Revenue") - F.col("PurchaseCost")
    adjusted = as_double(gross) - F.col("_freight")
    return agg.select(
        "VendorNumber",
        "Classification",
        "VendorName",
        F.col("BrandCount").cast("bigint").alias("BrandCount"),
        money("PurchaseCost").alias("PurchaseCost"),
        money("Revenue").alias("Revenue"),
        money(gross).alias("GrossProfit"),
        adjusted.alias("AdjustedProfit"),
        "InventoryAtRisk",
        money("EndingInventoryUnits").alias("EndingInventoryUnits"),
        F.col("AvgLeadDaysWeightedSum").cast("bigint").alias("AvgLeadDaysWeightedSum"),
        F.col("AvgLeadDaysWeight").cast("bigint").alias("AvgLeadDaysWeight"),
        (guarded_ratio(gross, F.col("Revenue")) * 100).alias("GrossMarginPct"),
        (guarded_ratio(adjusted, F.col("Revenue")) * 100).alias("AdjustedMarginPct"),
        guarded_ratio(F.col("AvgLeadDaysWeightedSum"), F.col("AvgLeadDaysWeight")).alias("AvgLeadDays"),
    )


def category_performance_summary(rows: DataFrame, with_stock: bool = True) -> DataFrame:
    """One row per class: distinct vendors and brands, sums and gross margin.

    A vendor or brand active in several classes counts in each. Rows without
    stock columns are summed up without InventoryAtRisk (``with_stock`` false).
    """
    risk = [exact_sum("InventoryAtRisk").alias("InventoryAtRisk")] if with_stock else []
    agg = rows.groupBy("Classification").agg(
        F.count_distinct("VendorNumber").alias("VendorCount"),
        F.count_distinct("Brand").alias("BrandCount"),
        F.sum("PurchaseCost").alias("PurchaseCost"),
        F.sum("Revenue").alias("Revenue"),
        exact_sum("AllocatedFreight").alias("_freight"),
        *risk,
    )
    gross = F.col("Revenue") - F.col("PurchaseCost")
    return agg.select(
        "Classification",
        F.col("VendorCount").cast("bigint").alias("VendorCount"),
        F.col("BrandCount").cast("bigint").alias("BrandCount"),
        money("PurchaseCost").alias("PurchaseCost"),
        money("Revenue").alias("Revenue"),
        money(gross).alias("GrossProfit"),
        (as_double(gross) - F.col("_freight")).alias("AdjustedProfit"),
        *(["InventoryAtRisk"] if with_stock else []),
        (guarded_ratio(gross, F.col("Revenue")) * 100).alias("GrossMarginPct"),
    )


def vendor_tier_summary(rollup: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Exactly four rows, one per tier, empty tiers included.

    Sums are 0 and the mean score is null for an empty tier. The mean score
    is taken from the exact score numerators, so it does not depend on the
    order vendors are summed in. Rows are ordered by mean score descending,
    empty tiers last.
    """
    r = rollup.alias("r")
    c = scorecard.alias("c")
    vendors = r.join(c, F.col("r.VendorNumber").eqNullSafe(F.col("c.VendorNumber")), "inner").select(
        "c.PerformanceTier",
        "c.ScoreNumerator",
        "c.VendorCount",
        "r.Revenue",
        "r.AdjustedProfit",
        "r.InventoryAtRisk",
        "r.EndingInventoryUnits",
    )
    agg = vendors.groupBy("PerformanceTier").agg(
        F.count(F.lit(1)).alias("VendorCount"),
        F.sum("Revenue").alias("Revenue"),
        exact_sum("AdjustedProfit").alias("AdjustedProfit"),
        exact_sum("InventoryAtRisk").alias("InventoryAtRisk"),
        F.sum("EndingInventoryUnits").alias("EndingInventoryUnits"),
        F.sum("ScoreNumerator").alias("_score_sum"),
        F.max("VendorCount").alias("_n"),
    )
    spark = rollup.sparkSession
    tiers = spark.createDataFrame([(t, i) for i, t in enumerate(TIER_ORDER)], "PerformanceTier string, _tier_order int")
    zero = F.lit(0).cast("decimal(38,4)")
    out = tiers.join(agg, "PerformanceTier", "left").select(
        "PerformanceTier",
        F.coalesce(F.col("VendorCount"), F.lit(0)).cast("bigint").alias("VendorCount"),
        money(F.coalesce(F.col("Revenue"), zero)).alias("Revenue"),
        F.coalesce(F.col("AdjustedProfit"), F.lit(0.0)).alias("AdjustedProfit"),
        F.coalesce(F.col("InventoryAtRisk"), F.lit(0.0)).alias("InventoryAtRisk"),
        money(F.coalesce(F.col("EndingInventoryUnits"), zero)).alias("EndingInventoryUnits"),
        (
            F.col("_score_sum").cast("double") / (F.col("_n") * 2 * F.col("VendorCount")).cast("double")
        ).alias("AveragePerformanceScore"),
        "_tier_order",
    )
    return out.orderBy(F.desc_nulls_last("AveragePerformanceScore"), "_tier_order").drop("_tier_order")
