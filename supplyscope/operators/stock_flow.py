"""Stock of each store over time: where units go missing and how long they have been lying."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplyscope.functions.cleaning import MEASURE_TYPE, parse_measure, parse_timestamp
from supplyscope.functions.metrics import as_double, money

OPENING_DAY, CLOSING_DAY = "2025-01-01", "2025-12-31"


def store_stock_variance(
    purchases: DataFrame,
    sales: DataFrame,
    opening: DataFrame,
    closing: DataFrame,
    first_day: str = OPENING_DAY,
    last_day: str = CLOSING_DAY,
) -> DataFrame:
    """Counted closing stock against opening stock plus receipts minus sales, per Store and Brand.

    A negative VarianceUnits means missing stock; VarianceCost values it at the
    brand's average purchase cost over all stores (0 without purchased units).
    Receipts and sales count when dated between ``first_day`` and
    ``last_day``; UndatedLines says how many lines had no valid date and so
    could not be placed. A key that is in only some of the tables has 0 for
    the others, and a null Brand is a group like any other.

    The four tables are stacked and reduced in one shuffle.
    """
    parts = ("OpeningUnits", "ReceivedUnits", "SoldUnits", "CountedUnits")

    def lines(df: DataFrame, part: str, units: str, day: Column | None = None) -> DataFrame:
        span = (F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
        counts = F.lit(True) if day is None else day.between(*span)
        undated = F.lit(0) if day is None else day.isNull().cast("int")
        none = F.lit(0).cast(MEASURE_TYPE)
        values = [F.when(counts, parse_measure(units)).otherwise(none) if p == part else none for p in parts]
        return df.select("Store", "Brand", *(v.alias(p) for v, p in zip(values, parts)), undated.alias("undated"))

    stacked = (
        lines(opening, "OpeningUnits", "onHand")
        .unionByName(lines(purchases, "ReceivedUnits", "Quantity", parse_timestamp("ReceivingDate").cast("date")))
        .unionByName(lines(sales, "SoldUnits", "SalesQuantity", F.col("SalesDate").cast("date")))
        .unionByName(lines(closing, "CountedUnits", "onHand"))
    )
    expected = F.col("OpeningUnits") + F.col("ReceivedUnits") - F.col("SoldUnits")
    stores = (
        stacked.groupBy("Store", "Brand")
        .agg(*(money(F.sum(p)).alias(p) for p in parts), F.sum("undated").alias("UndatedLines"))
        .withColumn("ExpectedUnits", expected.cast("decimal(38,4)"))
        .withColumn("VarianceUnits", (F.col("CountedUnits") - F.col("ExpectedUnits")).cast("decimal(38,4)"))
    )
    units, cost = F.sum(parse_measure("Quantity")), F.sum(parse_measure("Dollars"))
    costs = purchases.groupBy(F.col("Brand").alias("_brand")).agg(
        F.when(units > 0, as_double(cost) / as_double(units)).alias("_unit_cost")
    )
    return stores.join(costs, F.col("Brand").eqNullSafe(F.col("_brand")), "left").select(
        "Store", "Brand", "OpeningUnits", "ReceivedUnits", "SoldUnits", "ExpectedUnits", "CountedUnits", "VarianceUnits",
        F.coalesce(as_double(F.col("VarianceUnits")) * F.col("_unit_cost"), F.lit(0.0)).alias("VarianceCost"),
        "UndatedLines",
    )


def closing_stock_ageing(purchases: DataFrame, closing: DataFrame, closing_day: str = CLOSING_DAY) -> DataFrame:
    """Closing stock of each Store and Brand by the day it was received, first in, first out.

    The oldest units leave first, so what is left fills the latest receipts.
    There is one row per receiving day with units left. Units beyond all known
    receipts form a row whose ReceivedOn, AgeDays and CostLeft are null.
    Groups without closing stock are left out.

    Receipts are summed per day first; a window then runs over the days of one
    store's brand, never over its lines. The closing count takes part in it as
    the row without a day, which sorts behind all receipts.
    """
    last, none = F.lit(closing_day).cast("date"), F.lit(0).cast(MEASURE_TYPE)
    received = parse_timestamp("ReceivingDate").cast("date")
    layers = purchases.where(received <= last).select(
        "Store", "Brand", received.alias("ReceivedOn"),
        parse_measure("Quantity").alias("q"), parse_measure("Dollars").alias("d"), none.alias("c"),
    )
    counted = closing.select(
        "Store", "Brand", F.lit(None).cast("date").alias("ReceivedOn"), none.alias("q"), none.alias("d"), parse_measure("onHand").alias("c")
    )
    days = (
        layers.unionByName(counted)
        .groupBy("Store", "Brand", "ReceivedOn")
        .agg(F.sum("q").alias("q"), F.sum("d").alias("d"), F.sum("c").alias("c"))
        .where("ReceivedOn is null or q > 0")
    )
    group = Window.partitionBy("Store", "Brand")
    later = group.orderBy(F.col("ReceivedOn").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    open_units = F.sum("c").over(group) - F.coalesce(F.sum("q").over(later), none)
    left = days.withColumn("open", open_units).withColumn(
        "left", F.when(F.col("ReceivedOn").isNull(), F.col("open")).otherwise(F.least("q", "open"))
    )
    return left.where("left > 0").select(
        "Store", "Brand", "ReceivedOn",
        money(F.col("left")).alias("UnitsLeft"),
        F.date_diff(last, "ReceivedOn").cast("bigint").alias("AgeDays"),
        F.when(F.col("ReceivedOn").isNotNull(), as_double(F.col("left")) * as_double(F.col("d")) / as_double(F.col("q"))).alias("CostLeft"),
    )
