"""Plan shape: what the physical plans promise at scale."""

import re

from supplyscope import jobs


def executed_plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_brand_stages_scan_each_input_once_without_single_partition(spark, small_dir, scratch):
    from supplyscope.operators import brand as B
    from supplyscope.plans.analytics import summarize_inputs

    s = summarize_inputs(jobs.raw_inputs(spark, small_dir))
    joined = B.with_price_reference(B.brand_profitability(s.purchases, s.sales), s.prices)
    plan = executed_plan(joined)
    scans = re.findall(r"FileScan parquet[^\n]*?(\w+)\.parquet", plan)
    assert sorted(scans) == ["purchase_prices", "purchases", "store_sales"]
    assert "SinglePartition" not in plan and "EvalPython" not in plan

    joined.write.parquet(f"{scratch}/joined")
    written = spark.read.parquet(f"{scratch}/joined")
    rows = B.with_stock_exposure(B.with_freight_allocation(written, s.freight), s.stock)
    plan = executed_plan(rows)
    scans = re.findall(r"FileScan parquet[^\n]*?(\w+)\.parquet", plan)
    assert "purchases" not in scans and "store_sales" not in scans
    assert scans.count("begin_inventory") == 1 and scans.count("end_inventory") == 1
    assert scans.count("vendor_invoices") <= 2
    assert "SinglePartition" not in plan


def test_fact_scans_read_only_needed_columns(spark, small_dir):
    plan = executed_plan(jobs.sales_summary(spark, small_dir))
    scan = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    assert "SalesQuantity" in scan
    assert "SalesPrice" not in scan and "Store" not in scan and "SalesDate" not in scan


def test_fact_aggregation_hashes_before_the_shuffle(spark, small_dir):
    plan = executed_plan(jobs.purchase_summary(spark, small_dir))
    first_exchange = plan.rfind("Exchange hashpartitioning")
    assert "HashAggregate" in plan[first_exchange:], "partial hash aggregate below the first shuffle"
    assert "SortAggregate" not in plan[first_exchange:], "no sort-based aggregate over raw lines"


def first_aggregate_above_scans(plan):
    """For each file scan, the nearest aggregate node above it in the plan tree."""
    lines = plan.split("\n")
    found = []
    for i, line in enumerate(lines):
        if "FileScan" not in line:
            continue
        depth = len(line) - len(line.lstrip(" :+-"))
        for above in reversed(lines[:i]):
            d = len(above) - len(above.lstrip(" :+-"))
            if d < depth and "Aggregate" in above:
                found.append(above.strip(" :+-").split("(")[0])
                break
            depth = min(depth, d)
    return found


def test_raw_invoice_rows_meet_only_hash_aggregation(spark, small_dir):
    plan = executed_plan(jobs.vendor_freight(spark, small_dir))
    assert set(re.findall(r"FileScan parquet[^\n]*?(\w+)\.parquet", plan)) == {"vendor_invoices"}
    aggregates = first_aggregate_above_scans(plan)
    assert aggregates and all(a == "HashAggregate" for a in aggregates), aggregates
