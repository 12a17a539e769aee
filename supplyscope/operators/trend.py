"""Margins over time, from purchases and sales by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyscope.functions.cleaning import MEASURE_TYPE, parse_measure, parse_timestamp
from supplyscope.functions.metrics import as_double, guarded_ratio, money
from supplyscope.operators.brand import with_freight_allocation
from supplyscope.operators.vendor import exact_sum

TREND_YEAR = 2025


def monthly_trade(purchases: DataFrame, sales: DataFrame) -> DataFrame:
    """Revenue and PurchaseCost per VendorNumber, Brand and Month.

    Sales count in the month of their sale, purchases in that of their order;
    lines without a valid date share a null month. Both tables are stacked and
    reduced in one shuffle, so a side without lines is 0 and nulls group as
    equal.
    """
    zero = F.lit(0).cast(MEASURE_TYPE)

    def lines(df: DataFrame, vendor: str, day: Column, revenue: Column, cost: Column) -> DataFrame:
        month = F.trunc(day.cast("date"), "month").alias("Month")
        return df.select(F.col(vendor).alias("VendorNumber"), "Brand", month, revenue.alias("r"), cost.alias("c"))

    sold = lines(sales, "VendorNo", F.col("SalesDate"), parse_measure("SalesDollars"), zero)
    bought = lines(purchases, "VendorNumber", parse_timestamp("PODate"), zero, parse_measure("Dollars"))
    return (
        sold.unionByName(bought)
        .groupBy("VendorNumber", "Brand", "Month")
        .agg(money(F.sum("r")).alias("Revenue"), money(F.sum("c")).alias("PurchaseCost"))
    )


def vendor_brand_margin_trend(monthly: DataFrame, vendor_freight: DataFrame, year: int = TREND_YEAR) -> DataFrame:
    """Adjusted margin per vendor, brand and month, and the trend of each vendor's margin.

    A vendor's freight is spread over all its rows by purchase cost.
    VendorMarginSlope is the least-squares change in margin points per month
    over the months of ``year`` in which the vendor sold anything; it is null
    below two such months. A negative slope means that the margin erodes.

    ``monthly`` is read several times, so callers pass a written table.
    """
    rows = with_freight_allocation(monthly, vendor_freight)
    sums = rows.groupBy("VendorNumber", "Month").agg(
        F.sum("Revenue").alias("_revenue"), F.sum("PurchaseCost").alias("_cost"), exact_sum("AllocatedFreight").alias("_freight")
    )
    profit = as_double(F.col("_revenue") - F.col("_cost")) - F.col("_freight")
    margins = sums.select(
        "VendorNumber", "Month", "_revenue", (guarded_ratio(profit, F.col("_revenue")) * 100).alias("VendorMarginPct")
    )
    number = F.when((F.year("Month") == year) & (F.col("_revenue") > 0), F.month("Month"))
    slopes = margins.groupBy("VendorNumber").agg(
        F.when(F.count(number) >= 2, F.round(F.regr_slope("VendorMarginPct", number), 4)).alias("VendorMarginSlope")
    )
    r, m, s = rows.alias("r"), margins.alias("m"), slopes.alias("s")
    same_month = F.col("r.VendorNumber").eqNullSafe(F.col("m.VendorNumber")) & F.col("r.Month").eqNullSafe(F.col("m.Month"))
    return (
        r.join(m, same_month)
        .join(s, F.col("r.VendorNumber").eqNullSafe(F.col("s.VendorNumber")))
        .select(
            "r.VendorNumber", "r.Brand", "r.Month", "r.Revenue", "r.PurchaseCost", "r.AllocatedFreight",
            "r.AdjustedProfit", "r.AdjustedMarginPct", "m.VendorMarginPct", "s.VendorMarginSlope",
        )
    )
