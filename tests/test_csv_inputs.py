"""The same analytics from CSV exports of the inputs."""

from helpers import rows_of
from supplyscope.plans.analytics import build_vendor_tables
from supplyscope.sources.inputs import INPUT_TABLES, read_input


def test_csv_inputs_give_the_same_vendor_figures(spark, small_dir, scratch):
    for table in INPUT_TABLES:
        spark.read.parquet(f"{small_dir}/{table}.parquet").write.option("header", True).option("escape", '"').csv(
            f"{scratch}/{table}.csv"
        )
    from_csv = {t: read_input(spark, scratch, t, fmt="csv", keep_order=(t == "purchase_prices")) for t in INPUT_TABLES}
    from_parquet = {t: read_input(spark, small_dir, t, keep_order=(t == "purchase_prices")) for t in INPUT_TABLES}
    figures = ["VendorNumber", "PurchaseCost", "Revenue", "AdjustedProfit", "InventoryAtRisk", "PerformanceScore"]
    a = build_vendor_tables(from_csv).summary.select(*figures)
    b = build_vendor_tables(from_parquet).summary.select(*figures)
    assert rows_of(a) == rows_of(b)
