"""Approximate answers against exact ones, and vendor segments."""

from pyspark.sql import functions as F

from supplyscope import jobs
from supplyscope.operators import sketches as SK
from supplyscope.functions.cleaning import parse_measure


def test_approx_brand_counts_within_error(spark, small_dir):
    sales = spark.read.parquet(f"{small_dir}/store_sales.parquet")
    exact = {
        r[0]: r[1]
        for r in sales.groupBy("VendorNo").agg(F.count_distinct("Brand")).collect()
    }
    for r in SK.approx_brands_per_vendor(sales).collect():
        e = exact[r.VendorNumber]
        assert abs(r.ApproxBrands - e) <= max(1, 0.05 * e)


def test_approx_quantiles_rank_error(spark, small_dir):
    vt = jobs._vendor_tables(spark, small_dir)
    values = sorted(r[0] for r in vt.rollup.select("InventoryAtRisk").collect())
    n = len(values)
    q = SK.approx_inventory_risk_quantiles(vt.rollup).collect()[0]
    for p, v in ((0.75, q.p75), (0.9, q.p90)):
        target = p * (n - 1) + 1
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert ranks and min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n)


def test_top_revenue_vendors_are_the_largest(spark, small_dir):
    sales = spark.read.parquet(f"{small_dir}/store_sales.parquet")
    exact = (
        sales.groupBy("VendorNo").agg(F.sum(parse_measure("SalesDollars")).cast("double").alias("r"))
        .orderBy(F.desc("r")).limit(10).collect()
    )
    got = SK.approx_top_revenue_vendors(sales).collect()
    assert [r.VendorNumber for r in got] == [r.VendorNo for r in exact]
