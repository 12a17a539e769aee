"""Lasting changes in how long a vendor takes to deliver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplyscope.functions.cleaning import is_present, parse_timestamp
from supplyscope.functions.metrics import as_double

#: Fewest orders before and after a shift, and the squared ratio to the noise from which it counts.
LEAST_ORDERS, LEAST_RATIO = 10, 25


def lead_time_shifts(purchases: DataFrame, least_orders: int = LEAST_ORDERS) -> DataFrame:
    """Per vendor the day that best splits its lead times in two, and whether they really shifted there.

    An order's lead time runs from its earliest order date to its latest
    receipt, in calendar days; orders that lack either, or end before they
    start, are left out, as are lines without a vendor or order number. The
    best day leaves the smallest sum of squares around the two means (the
    earliest of equal ones). Vendors without ``least_orders`` orders on each
    side of some day are left out.

    Orders are reduced to sums per vendor and day before any are sorted, so a
    vendor's window holds days, however many orders it has.
    """
    orders = (
        purchases.where(F.col("VendorNumber").isNotNull() & is_present("PONumber"))
        .groupBy("VendorNumber", "PONumber")
        .agg(F.min(parse_timestamp("PODate").cast("date")).alias("day"), F.max(parse_timestamp("ReceivingDate").cast("date")).alias("received"))
        .withColumn("lead", F.date_diff("received", "day").cast("bigint"))
        .where("lead >= 0")
    )
    days = orders.groupBy("VendorNumber", "day").agg(
        F.count("*").alias("n"), F.sum("lead").alias("sum"), F.sum(F.col("lead") * F.col("lead")).alias("squares")
    )
    vendor = Window.partitionBy("VendorNumber")
    earlier = vendor.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)

    def before(c: str) -> Column:
        return F.coalesce(F.sum(c).over(earlier), F.lit(0))

    splits = days.select(
        "VendorNumber", "day", before("n").alias("a"), before("sum").alias("s"),
        (F.sum("n").over(vendor) - before("n")).alias("b"), (F.sum("sum").over(vendor) - before("sum")).alias("t"), F.sum("squares").over(vendor).alias("squares"),
    ).where((F.col("a") >= least_orders) & (F.col("b") >= least_orders))

    def explained(total: str, n: str) -> Column:
        whole = F.col(total).cast("decimal(18,0)")
        return (whole * whole).cast("decimal(26,0)") / F.col(n).cast("decimal(12,0)")

    # exact up to 9 decimals, so equally good days are recognised as such
    splits = splits.withColumn("left", F.round(F.col("squares") - explained("s", "a") - explained("t", "b"), 9))
    best = splits.groupBy("VendorNumber").agg(F.min(F.struct("left", "day", "a", "s", "b", "t")).alias("x")).select("VendorNumber", "x.*")
    first, second = as_double("s") / F.col("a"), as_double("t") / F.col("b")
    noise = as_double("left") / (F.col("a") + F.col("b") - 2) * (1 / F.col("a") + 1 / F.col("b"))
    return best.select(
        "VendorNumber", F.col("day").alias("ShiftDay"), F.col("a").alias("OrdersBefore"), F.col("b").alias("OrdersAfter"),
        first.alias("LeadBefore"), second.alias("LeadAfter"), ((second - first) * (second - first) > LEAST_RATIO * noise).alias("Shifted"),
    )
