"""Which few vendors' brands carry spend and revenue, from running sums over sorted values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplyscope.functions.cleaning import MEASURE_TYPE, parse_measure
from supplyscope.functions.metrics import as_double, money
from supplyscope.session import materialize

#: Percent of the total that the rows before one of class A, and of class B, may hold.
A_BELOW, B_BELOW = 80, 95


def running_sums(df: DataFrame, value: str, by: str, order: list[Column]) -> DataFrame:
    """``df`` with ``before``, the sum of ``value`` over all earlier rows, and ``total``, within each value of ``by``.

    Rows are sorted in ranges, which add up side by side; each then starts from
    the sum of the ranges before it. Only one row per range is ever gathered.
    ``order`` must tell all rows of a ``by`` group apart, and ``by`` must have
    few values.
    """
    ranged = materialize(df.repartitionByRange(F.col(by), *order).withColumn("_range", F.spark_partition_id()), "sorted_ranges")
    sums = ranged.groupBy(by, "_range").agg(F.sum(value).alias("_sum"))
    whole = Window.partitionBy(by)  # one row per range
    offsets = sums.select(
        by, "_range", (F.sum("_sum").over(whole.orderBy("_range")) - F.col("_sum")).alias("_offset"), F.sum("_sum").over(whole).alias("total")
    )
    inside = Window.partitionBy(by, "_range").orderBy(*order)
    local = ranged.withColumn("_local", F.sum(value).over(inside) - F.col(value))
    return local.join(offsets, [by, "_range"]).withColumn("before", F.col("_local") + F.col("_offset")).drop("_range", "_local", "_offset")


def spend_revenue_classes(purchases: DataFrame, sales: DataFrame, a_below: float = A_BELOW, b_below: float = B_BELOW) -> DataFrame:
    """Purchase cost and revenue per vendor and brand, each with its cumulative percent and class.

    Rows are sorted by the measure, largest first, then by vendor and brand. A
    row is in class A if those before it hold less than ``a_below`` percent of
    the total, B below ``b_below``, else C. Negative sums count as 0; without a
    positive total everything is in class C at 0 percent.
    """
    zero = F.lit(0).cast(MEASURE_TYPE)
    bought = purchases.select("VendorNumber", "Brand", parse_measure("Dollars").alias("c"), zero.alias("r"))
    sold = sales.select(F.col("VendorNo").alias("VendorNumber"), "Brand", zero.alias("c"), parse_measure("SalesDollars").alias("r"))
    rows = bought.union(sold).groupBy("VendorNumber", "Brand").agg(money(F.sum("c")).alias("Cost"), money(F.sum("r")).alias("Revenue"))
    measures = ("Cost", "Revenue")
    stacked = rows.select(
        "VendorNumber", "Brand", F.explode(F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).alias("amount")) for m in measures))).alias("m")
    ).select("VendorNumber", "Brand", "m.*", F.greatest(F.col("m.amount"), F.lit(0)).cast("decimal(30,4)").alias("counted"))
    order = [F.desc("amount"), F.asc_nulls_last("VendorNumber"), F.asc_nulls_last("Brand")]
    summed = running_sums(stacked, "counted", "measure", order)

    def below(percent: float) -> Column:
        return F.col("before") * 100 < F.col("total") * F.lit(str(percent)).cast("decimal(7,4)")

    share = F.when(F.col("total") > 0, as_double(F.col("before") + F.col("counted")) * 100 / as_double(F.col("total"))).otherwise(F.lit(0.0))
    summed = summed.select(
        "VendorNumber", "Brand", "measure", "amount", share.alias("share"), F.when(below(a_below), "A").when(below(b_below), "B").otherwise("C").alias("class")
    )

    def of(measure: str, column: str) -> Column:
        return F.max(F.when(F.col("measure") == measure, F.col(column)))

    return summed.groupBy("VendorNumber", "Brand").agg(
        of("Cost", "amount").alias("PurchaseCost"), of("Cost", "share").alias("CumulativeCostPct"), of("Cost", "class").alias("CostClass"),
        of("Revenue", "amount").alias("Revenue"), of("Revenue", "share").alias("CumulativeRevenuePct"), of("Revenue", "class").alias("RevenueClass"),
    )
