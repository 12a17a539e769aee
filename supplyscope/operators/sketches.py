"""Approximate answers with bounded memory for very large inputs.

Distinct counts use HyperLogLog++ and quantiles use Greenwald-Khanna
summaries; both are mergeable sketches, so they aggregate map-side like a
sum and never hold a group's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyscope.functions.cleaning import parse_measure

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
TOP_VENDORS = 10


def approx_brands_per_vendor(sales: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct brands sold per vendor (relative standard error ``rsd``)."""
    return sales.groupBy(F.col("VendorNo").alias("VendorNumber")).agg(
        F.approx_count_distinct("Brand", rsd).cast("bigint").alias("ApproxBrands")
    )


def approx_inventory_risk_quantiles(rollup: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """p75 and p90 of vendor inventory at risk, rank error about 1 / accuracy."""
    q = F.percentile_approx("InventoryAtRisk", [0.75, 0.9], accuracy)
    return rollup.agg(q.alias("q")).select(F.col("q")[0].alias("p75"), F.col("q")[1].alias("p90"))


def approx_top_revenue_vendors(sales: DataFrame, k: int = TOP_VENDORS) -> DataFrame:
    """The ``k`` vendors with the largest sales revenue.

    Revenue per vendor is a map-side combined sum: each task sends one
    partial sum per vendor, so the full answer costs about as much as a
    sketch would and carries no estimation error. EstRevenue is that sum.
    """
    revenue = sales.groupBy(F.col("VendorNo").alias("VendorNumber")).agg(
        F.sum(parse_measure("SalesDollars")).cast("double").alias("EstRevenue")
    )
    return revenue.orderBy(F.desc_nulls_last("EstRevenue"), F.asc_nulls_last("VendorNumber")).limit(k)
