"""Stock moved between stores, and bought where all stores together hold too little."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplyscope.functions.cleaning import MEASURE_TYPE, parse_measure
from supplyscope.functions.metrics import as_double, guarded_ratio, money
from supplyscope.operators.stock_flow import CLOSING_DAY

PLAN_DAYS = 28


def store_replenishment_plan(
    purchases: DataFrame, sales: DataFrame, closing: DataFrame, last_day: str = CLOSING_DAY, days: int = PLAN_DAYS
) -> DataFrame:
    """Units of each Brand to move from store to store, or to buy (FromStore null), for the next ``days`` days.

    A store should hold what it sold in the ``days`` up to ``last_day``. Stock
    above that is surplus, stock below it need. Surplus units and needed units
    of a brand are lined up by store number and matched in that order; what is
    then still missing is bought. Value is at the brand's mean purchase cost.
    Negative sums count as 0, and rows without a brand are left out.

    Both lines are cut wherever a store begins on either of them, so a brand
    costs one sorted pass over its stores, not one over pairs of stores.
    """
    day, end = F.col("SalesDate").cast("date"), F.lit(last_day).cast("date")
    none = F.lit(0).cast(MEASURE_TYPE)
    sold = sales.where(day.between(F.date_sub(end, days - 1), end)).select("Store", "Brand", parse_measure("SalesQuantity").alias("t"), none.alias("s"))
    held = closing.select("Store", "Brand", none.alias("t"), parse_measure("onHand").alias("s"))
    zero = F.lit(0)
    stores = sold.union(held).where("Brand is not null").groupBy("Store", "Brand").agg(
        (F.greatest(F.sum("s"), zero) - F.greatest(F.sum("t"), zero)).cast("decimal(38,8)").alias("over")
    )
    brand = Window.partitionBy("Brand")
    line = brand.orderBy(F.asc_nulls_first("Store"))
    surplus, need = F.greatest(F.col("over"), zero), F.greatest(-F.col("over"), zero)
    placed = stores.where("over <> 0").select(
        "Brand", "Store", "over", F.sum(surplus).over(brand).alias("surplus"), F.sum(need).over(brand).alias("need"),
        F.when(F.col("over") > 0, F.sum(surplus).over(line) - surplus).otherwise(F.sum(need).over(line) - need).alias("at"),
    )

    def store(side: Column) -> Column:
        return F.when(side, F.struct("Store"))

    cuts = placed.select("Brand", "surplus", "need", "at", store(F.col("over") > 0).alias("giver"), store(F.col("over") < 0).alias("taker"))
    ends = placed.select("Brand", "surplus", "need").distinct().select("*", F.col("surplus").alias("at"), F.lit(None).alias("giver"), F.lit(None).alias("taker"))
    cuts = cuts.union(ends).groupBy("Brand", "surplus", "need", "at").agg(F.max("giver").alias("giver"), F.max("taker").alias("taker"))
    along = brand.orderBy("at")
    pieces = cuts.select(
        "Brand",
        F.when(F.col("at") < F.col("surplus"), F.last("giver", ignorenulls=True).over(along)).getField("Store").alias("FromStore"),
        F.last("taker", ignorenulls=True).over(along).getField("Store").alias("ToStore"),
        money(F.least(F.coalesce(F.lead("at").over(along), F.col("need")), F.col("need")) - F.col("at")).alias("Units"),
    ).where("Units > 0")
    cost = purchases.where("Brand is not null").groupBy(F.col("Brand").alias("_brand")).agg(
        guarded_ratio(F.sum(parse_measure("Dollars")), F.sum(parse_measure("Quantity"))).alias("cost")
    )
    priced = pieces.join(cost, F.col("Brand") == F.col("_brand"), "left")
    return priced.select("Brand", "FromStore", "ToStore", "Units", (as_double("Units") * F.coalesce("cost", F.lit(0.0))).alias("Value"))
