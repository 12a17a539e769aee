"""Stock that is spelled differently from the price list, matched to it by edit distance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyscope.functions.cleaning import SPACE_CLASS

#: Largest part of the longer text that may differ.
MAX_DIFFERENCE = 0.4


def _plain(text: Column) -> Column:
    return F.regexp_replace(F.lower(text), f"{SPACE_CLASS}+", " ")


def stock_description_repair(stock: DataFrame, price_reference: DataFrame, max_difference: float = MAX_DIFFERENCE) -> DataFrame:
    """For stock without an equal description in its brand's price list, the closest one there.

    ``stock`` comes from ``stock_reconciliation``. Distance counts inserted,
    deleted and replaced characters, whatever the case and the amount of white
    space; PriceDescription is null if it exceeds ``max_difference`` of the
    longer text. Of equally close descriptions the first in code point order is
    taken. Several spellings may go to one description, but no stock row goes
    to two. Brands without a price list are left out.
    """
    listed = price_reference.where("Brand is not null").select("Brand", F.col("Description").alias("PriceDescription")).distinct()
    s, p = stock.alias("s"), listed.alias("p")
    unmatched = s.join(p, (F.col("s.Brand") == F.col("p.Brand")) & (F.col("s.Description") == F.col("p.PriceDescription")), "left_anti")
    own, other = _plain(F.col("Description")), _plain(F.col("PriceDescription"))
    closest = (
        unmatched.join(listed, "Brand")
        .withColumn("Distance", F.levenshtein(own, other))
        .withColumn("near", F.col("Distance") <= F.lit(str(max_difference)).cast("decimal(5,4)") * F.greatest(F.char_length(own), F.char_length(other)))
        .groupBy("Brand", "Description", "BeginningInventoryUnits", "EndingInventoryUnits")
        .agg(F.min(F.struct("Distance", "PriceDescription", "near")).alias("best"))
    )
    return closest.select(
        "Brand", F.col("Description").alias("StockDescription"), F.when(F.col("best.near"), F.col("best.PriceDescription")).alias("PriceDescription"),
        "best.Distance", "BeginningInventoryUnits", "EndingInventoryUnits",
    )


def with_repaired_descriptions(stock: DataFrame, repairs: DataFrame) -> DataFrame:
    """``stock`` counted under the price list's descriptions that ``repairs`` found."""
    found = repairs.where("PriceDescription is not null").select(
        F.col("Brand").alias("_brand"), F.col("StockDescription").alias("_spelling"), F.col("PriceDescription").alias("_listed")
    )
    joined = stock.join(found, (F.col("Brand") == F.col("_brand")) & (F.col("Description") == F.col("_spelling")), "left")
    sums = [c for c in stock.columns if c not in ("Brand", "Description")]
    named = joined.select("Brand", F.coalesce("_listed", "Description").alias("Description"), *sums)
    return named.groupBy("Brand", "Description").agg(*(F.sum(c).cast("decimal(38,4)").alias(c) for c in sums))
