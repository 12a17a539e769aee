"""Vendor groups linked through shared brands in the price list.

Vendors and brands form a bipartite graph with an edge for every price-list
entry. Connected groups are found by min-label propagation: every vendor
starts with its own number as label; each round a brand takes the smallest
label among its vendors and each vendor the smallest label among its brands
(and its own), then also the label of the vendor its label names
(pointer jumping, so long chains shorten quickly). When no label changes,
every vendor holds the smallest vendor number of its group.

Each round is two joins and two aggregations over the edge list with
map-side partial minimums, so a brand listed by many vendors stays one row
per task. Labels are written to the shared checkpoint folder every round,
which keeps the plan short and lets a lost executor resume from the last
round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyscope.session import materialize


def vendor_brand_edges(prices: DataFrame) -> DataFrame:
    """Distinct (VendorNumber, Brand) pairs with both present."""
    return (
        prices.select("VendorNumber", "Brand")
        .where(F.col("VendorNumber").isNotNull() & F.col("Brand").isNotNull())
        .distinct()
    )


def connected_vendor_groups(prices: DataFrame) -> DataFrame:
    """One row per vendor: GroupId (smallest vendor in its group) and GroupSize."""
    edges = materialize(vendor_brand_edges(prices), "vendor_brand_edges")
    labels = materialize(
        edges.select("VendorNumber").distinct().select("VendorNumber", F.col("VendorNumber").alias("label")),
        "vendor_labels",
    )
    while True:
        brand_labels = (
            edges.join(labels, "VendorNumber").groupBy("Brand").agg(F.min("label").alias("blabel"))
        )
        offered = edges.join(brand_labels, "Brand").groupBy("VendorNumber").agg(F.min("blabel").alias("offer"))
        hooked = materialize(
            labels.join(offered, "VendorNumber", "left").select(
                "VendorNumber",
                F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("label"),
                (F.col("offer") < F.col("label")).alias("_changed"),
            ),
            "vendor_labels",
        )
        # Shortcut: a vendor also takes the label of the vendor its label
        # names, which halves label chains each round.
        target = hooked.select(F.col("VendorNumber").alias("_target"), F.col("label").alias("_jump"))
        updated = hooked.join(target, hooked.label == target._target, "left").select(
            "VendorNumber",
            F.least(F.col("label"), F.coalesce(F.col("_jump"), F.col("label"))).alias("label"),
            (F.col("_changed") | F.coalesce(F.col("_jump") < F.col("label"), F.lit(False))).alias("_changed"),
        )
        updated = materialize(updated, "vendor_labels")
        changed = updated.where(F.col("_changed")).limit(1).count()
        labels = updated.select("VendorNumber", "label")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("GroupSize"))
    return labels.join(sizes, "label").select(
        "VendorNumber",
        F.col("label").cast("bigint").alias("GroupId"),
        F.col("GroupSize").cast("bigint").alias("GroupSize"),
    )
