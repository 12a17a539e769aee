"""What was paid for goods against what the price list asks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyscope.functions.cleaning import is_measure, parse_measure
from supplyscope.functions.metrics import as_double, money
from supplyscope.operators.vendor import exact_sum


def _counted_purchases(purchases: DataFrame) -> DataFrame:
    """Units and PaidCost per VendorNumber and Brand, without lines whose quantity or amount is no number."""
    return (
        purchases.where(is_measure("Quantity") & is_measure("Dollars"))
        .groupBy("VendorNumber", "Brand")
        .agg(money(F.sum(parse_measure("Quantity"))).alias("Units"), money(F.sum(parse_measure("Dollars"))).alias("PaidCost"))
    )


def _list_prices(prices: DataFrame) -> DataFrame:
    """The mean of each vendor's positive list prices per brand: _vendor, _brand and ListPrice."""
    price = parse_measure("PurchasePrice")
    return (
        prices.where(price > 0)
        .groupBy(F.col("VendorNumber").alias("_vendor"), F.col("Brand").alias("_brand"))
        .agg((as_double(F.sum(price)) / F.count(F.lit(1))).alias("ListPrice"))
    )


def purchase_price_overspend(purchases: DataFrame, prices: DataFrame) -> DataFrame:
    """Paid cost per VendorNumber and Brand against the vendor's list price and the brand's lowest one.

    A positive Overspend is money to reclaim, a LowestListPrice below
    ListPrice a reason to renegotiate. ListPrice is the mean of the vendor's
    positive prices for the brand; without one, Overspend and OverspendPct are
    null. Lines whose quantity or amount is no number are left out, and
    returns reduce both sums. Null keys group and match as equal.

    Both tables are reduced to one row per key before they are joined.
    """
    paid, listed = _counted_purchases(purchases), _list_prices(prices)
    lowest = listed.groupBy(F.col("_brand").alias("_any_brand")).agg(F.min("ListPrice").alias("LowestListPrice"))
    at_list = as_double(F.col("Units")) * F.col("ListPrice")
    overspend = as_double(F.col("PaidCost")) - at_list
    return (
        paid.join(listed, F.col("VendorNumber").eqNullSafe(F.col("_vendor")) & F.col("Brand").eqNullSafe(F.col("_brand")), "left")
        .join(lowest, F.col("Brand").eqNullSafe(F.col("_any_brand")), "left")
        .select(
            "VendorNumber", "Brand", "Units", "PaidCost", "ListPrice", "LowestListPrice",
            F.round(overspend, 4).alias("Overspend"),
            F.when(F.col("Units") > 0, F.round(overspend / at_list * 100, 4)).alias("OverspendPct"),
        )
    )


def vendor_exit_impact(purchases: DataFrame, sales: DataFrame, prices: DataFrame) -> DataFrame:
    """What gross profit would gain or lose if each vendor were dropped.

    A brand that another vendor lists too would be bought there at the lowest
    list price; the others' sales and cost would go. A positive ProfitChange
    means that profit rises without the vendor. Purchase lines whose quantity
    or amount is no number are left out, as are lines without a vendor; a null
    brand is a brand. Freight plays no part.
    """
    sold = sales.groupBy(F.col("VendorNo").alias("VendorNumber"), "Brand").agg(money(F.sum(parse_measure("SalesDollars"))).alias("Revenue"))
    none = F.lit(0).cast("decimal(38,4)")
    traded = _counted_purchases(purchases).withColumn("Revenue", none).unionByName(
        sold.select("VendorNumber", "Brand", none.alias("Units"), none.alias("PaidCost"), "Revenue")
    )
    traded = traded.where("VendorNumber is not null").groupBy("VendorNumber", "Brand").agg(*(F.sum(c).alias(c) for c in ("Units", "PaidCost", "Revenue")))
    listed = _list_prices(prices).where("_vendor is not null")
    cheapest = listed.groupBy(F.col("_brand").alias("_of")).agg(F.min(F.struct("ListPrice", "_vendor")).alias("first"))
    # the lowest price at any vendor but the cheapest one, for the cheapest one's own brands
    second = listed.join(cheapest, F.col("_brand").eqNullSafe(F.col("_of"))).groupBy("_brand").agg(
        F.first("first").alias("first"), F.min(F.when(F.col("_vendor") != F.col("first._vendor"), F.col("ListPrice"))).alias("second")
    )
    elsewhere = F.when(F.col("first._vendor") == F.col("VendorNumber"), F.col("second")).otherwise(F.col("first.ListPrice"))
    brands = traded.join(second, F.col("Brand").eqNullSafe(F.col("_brand")), "left").withColumn("price", elsewhere)
    brands = brands.withColumn("switch", as_double("Units") * F.col("price") - as_double("PaidCost"))
    sole = F.col("price").isNull()
    sums = brands.groupBy("VendorNumber").agg(
        F.count_if(sole).alias("SoleBrands"), F.count("price").alias("ReplaceableBrands"),
        money(F.sum(F.when(sole, F.col("Revenue")).otherwise(none))).alias("LostRevenue"),
        money(F.sum(F.when(sole, F.col("PaidCost")).otherwise(none))).alias("LostCost"),
        F.coalesce(exact_sum("switch"), F.lit(0.0)).alias("switch"),
    )
    change = as_double(F.col("LostCost") - F.col("LostRevenue")) - F.col("switch")
    return sums.select(
        "VendorNumber", "SoleBrands", "ReplaceableBrands", "LostRevenue", "LostCost",
        F.round("switch", 4).alias("SwitchCost"), F.round(change, 4).alias("ProfitChange"),
    )
