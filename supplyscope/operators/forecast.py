"""Short-range demand forecasts from daily sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyscope.functions.cleaning import parse_measure
from supplyscope.functions.metrics import as_double

#: Weeks that a forecast averages, and weeks that it looks ahead.
HISTORY_WEEKS, AHEAD_WEEKS = 8, 4


#: The day of the closing stock count; later sales are typing errors.
LAST_DAY = "2025-12-31"


def vendor_demand_forecast(sales: DataFrame, last_day: str = LAST_DAY) -> DataFrame:
    """Units each vendor is likely to sell on each of the 28 days after ``last_day``.

    A day's forecast is the mean of the same weekday over the last eight
    weeks; days without sales count as 0. The same rule, applied as of four
    weeks before ``last_day``, is held against the four weeks that followed:
    TestUnits were sold, TestForecastUnits were expected, and TestErrorPct is
    the sum of the daily misses in percent of TestUnits (null if nothing was
    sold). Vendors without a sale in the last twelve weeks are left out, as
    are lines without a date or dated later; IgnoredLines counts those lines of
    the vendor.

    Sales are reduced to at most 84 days per vendor before they are gathered.
    """
    ahead, days = 7 * AHEAD_WEEKS, 7 * (AHEAD_WEEKS + HISTORY_WEEKS)
    dated = sales.select(
        F.col("VendorNo").alias("VendorNumber"), F.col("SalesDate").cast("date").alias("day"), parse_measure("SalesQuantity").alias("units")
    ).withColumn("last", F.lit(last_day).cast("date"))
    unused = F.col("day").isNull() | (F.col("day") > F.col("last"))
    ignored = dated.groupBy(F.col("VendorNumber").alias("_vendor")).agg(F.count_if(unused).alias("IgnoredLines"))
    daily = (
        dated.withColumn("age", F.date_diff("last", "day"))
        .where((F.col("age") >= 0) & (F.col("age") < days))
        .groupBy("VendorNumber", "last", "age")
        .agg(as_double(F.sum("units")).alias("units"))
    )
    vendors = daily.groupBy("VendorNumber", "last").agg(F.map_from_entries(F.collect_list(F.struct("age", "units"))).alias("sold"))

    def units(age: Column) -> Column:
        return F.coalesce(F.try_element_at("sold", age.cast("int")), F.lit(0.0))

    def weekday_mean(youngest: Column) -> Column:
        """Mean units of the day ``youngest`` days before the last one and of the same weekday in the weeks before it."""
        weeks = F.sequence(F.lit(0), F.lit(HISTORY_WEEKS - 1))
        return F.aggregate(weeks, F.lit(0.0), lambda total, week: total + units(youngest + week * 7)) / HISTORY_WEEKS

    def over_test(value) -> Column:
        return F.aggregate(F.sequence(F.lit(0), F.lit(ahead - 1)), F.lit(0.0), lambda total, age: total + value(age))

    def expected(age: Column) -> Column:
        return weekday_mean(age % 7 + ahead)

    tested = vendors.select(
        "VendorNumber", "last", "sold",
        over_test(units).alias("TestUnits"),
        over_test(expected).alias("TestForecastUnits"),
        over_test(lambda age: F.abs(units(age) - expected(age))).alias("misses"),
    )
    tested = tested.join(ignored, F.col("VendorNumber").eqNullSafe(F.col("_vendor")))
    return tested.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(ahead)))).select(
        "VendorNumber",
        F.date_add("last", F.col("step")).alias("Day"),
        weekday_mean(F.pmod(-F.col("step"), F.lit(7))).alias("ForecastUnits"),
        "TestUnits",
        "TestForecastUnits",
        F.when(F.col("TestUnits") > 0, F.round(F.col("misses") / F.col("TestUnits") * 100, 2)).alias("TestErrorPct"),
        "IgnoredLines",
    )
