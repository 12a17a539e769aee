"""Typed tables by month: lost values of made-up lines, reruns, pruning, and equal summaries."""

from datetime import date
from decimal import Decimal

from supplyscope import jobs
from supplyscope.operators import summaries as S
from supplyscope.plans.typed_tables import MONTH_OF, read_typed, typed_table_totals, write_typed_tables


def made_up(spark):
    bought = [
        (1, "5", "10.5", "2025-01-31", "2025-02-03"), (1, "5", "10.5", "2025-01-31", "2025-02-03"), (None, "x", "1,200", "2025-01-02 10:00:00", "soon"),
        (2, " ", None, "2025-13-01", ""), (2, "-1", "1e1", None, None),
    ]
    sold = [(1, "2", "7", "2025-02-28"), (1, "?", "3", None)]
    billed = [(1, "4", "9", "1", "2025-03-01")]
    return {
        "purchases": spark.createDataFrame(bought, "VendorNumber long, Quantity string, Dollars string, PODate string, ReceivingDate string"),
        "store_sales": spark.createDataFrame(sold, "VendorNo long, SalesQuantity string, SalesDollars string, d string").selectExpr(
            "VendorNo", "SalesQuantity", "SalesDollars", "cast(d as timestamp_ntz) as SalesDate"
        ),
        "vendor_invoices": spark.createDataFrame(billed, "VendorNumber long, Quantity string, Dollars string, Freight string, InvoiceDate string"),
    }


def test_lost_values_and_reruns(spark, scratch):
    inputs = made_up(spark)
    want = {
        ("purchases", date(2025, 1, 1), 3, 3, 1, 10, 21), ("purchases", None, 2, 1, 1, -1, 10),
        ("store_sales", date(2025, 2, 1), 1, 0, 0, 2, 7), ("store_sales", None, 1, 1, 1, 0, 3),
        ("vendor_invoices", date(2025, 3, 1), 1, 0, 0, 4, 9),
    }
    for _ in range(2):
        write_typed_tables(spark, scratch, inputs)
        assert {tuple(r) for r in typed_table_totals(spark, scratch).collect()} == want
    lost = read_typed(spark, scratch, "lost_values").collect()
    assert sorted((r.table_name, r.column_name, r.text) for r in lost) == [
        ("purchases", "Dollars", "1,200"), ("purchases", "PODate", "2025-13-01"), ("purchases", "Quantity", "x"),
        ("purchases", "ReceivingDate", "soon"), ("store_sales", "SalesQuantity", "?"),
    ]
    assert all('"PODate":"2025-01-02T10:00:00.000"' in r.line for r in lost if r.text in ("x", "soon"))
    january = read_typed(spark, scratch, "purchases").where("Month = date'2025-01-01'")
    assert "PartitionFilters: [isnotnull(Month" in january._jdf.queryExecution().toString()
    write_typed_tables(spark, scratch, {t: df.limit(0) for t, df in inputs.items()})
    assert typed_table_totals(spark, scratch).isEmpty()


def test_summaries_are_the_same_from_typed_tables(spark, small_dir, scratch):
    raw = jobs.raw_inputs(spark, small_dir)
    write_typed_tables(spark, scratch, raw)
    typed = {t: read_typed(spark, scratch, t) for t in MONTH_OF}
    for table, summary in (("purchases", S.purchase_summary), ("store_sales", S.sales_summary), ("vendor_invoices", S.vendor_freight)):
        assert sorted(map(str, summary(typed[table]).collect())) == sorted(map(str, summary(raw[table]).collect()))
    totals = jobs.typed_monthly_tables(spark, small_dir).collect()
    assert {t: sum(r.row_count for r in totals if r.table_name == t) for t in MONTH_OF} == {t: raw[t].count() for t in MONTH_OF}
    assert all(isinstance(r.Units, Decimal) for r in totals)
