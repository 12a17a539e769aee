"""Data quality checks, vendor groups, CSV sources and the publish round trip."""

import os

import pytest

from helpers import make_input, make_inputs
from supplyscope.operators.graph import connected_vendor_groups
from supplyscope.operators import quality
from supplyscope.operators.quality import raw_input_quality_report, repeated_row_report
from supplyscope.plans.refresh import load_csv_folder, refresh_vendor_tables, table_name_for
from supplyscope.sources.inputs import MissingColumnsError, read_input, read_text_csv


def test_quality_report_counts_blanks_and_bad_values(spark):
    # Made up for the test: blanks, bad numbers and bad dates in three purchase lines.
    inputs = make_inputs(
        spark,
        purchases=[
            (1, " ", 10, "Gin", "1", "1", "2024-01-01", "bad", "x", "10"),
            (None, "A", 10, "Gin", "\t", "2", "2024-13-01", "2024-01-02", "1e3", "12d"),
            (1, "A", 10, "Gin", "1", "2", None, "", "3", "4"),
        ],
    )
    rep = {(r.table_name, r.column_name): r for r in raw_input_quality_report(inputs).collect()}
    assert rep[("purchases", "VendorName")].null_or_blank == 1
    assert rep[("purchases", "VendorNumber")].null_or_blank == 1
    assert rep[("purchases", "Classification")].null_or_blank == 1
    assert rep[("purchases", "Quantity")].unparseable == 1
    assert rep[("purchases", "Dollars")].unparseable == 1
    assert rep[("purchases", "PODate")].unparseable == 1 and rep[("purchases", "PODate")].null_or_blank == 1
    assert rep[("purchases", "ReceivingDate")].unparseable == 1 and rep[("purchases", "ReceivingDate")].null_or_blank == 1
    assert rep[("purchases", "Brand")].unparseable == 0 and rep[("purchases", "Brand")].rows == 3
    assert rep[("store_sales", "VendorNo")].rows == 0


def test_quality_report_requires_columns(spark):
    inputs = make_inputs(spark)
    inputs["purchases"] = inputs["purchases"].drop("Dollars")
    with pytest.raises(MissingColumnsError):
        raw_input_quality_report(inputs)


def test_repeated_rows_treat_nulls_as_equal(spark):
    rows = [(1, None, 10, "Gin", "1", "1", "d", "d", "1", "1")] * 3 + [(2, "B", 11, "Rum", "1", "1", "d", "d", "1", "1")]
    inputs = make_inputs(spark, purchases=rows)
    rep = {r.table_name: r for r in repeated_row_report(inputs).collect()}
    assert (rep["purchases"].rows, rep["purchases"].distinct_rows, rep["purchases"].repeated) == (4, 2, 2)


def test_repeats_are_counted_by_as_many_tasks_as_the_rows_need(spark, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 100)
    # Made up for the test: values that would agree if they were only written one after another.
    pairs = [("ab", "c"), ("a", "bc"), ("abc", None), (None, "abc"), ("", "abc"), ("-", None), (None, "-")]
    rows = spark.createDataFrame(pairs * 100, "a string, b string").coalesce(1)
    report = quality.repeated_rows(rows, "pairs")
    assert tuple(report.first()) == ("pairs", 700, 7, 693)
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression" in plan and ", 8" in plan.split("RepartitionByExpression")[1].splitlines()[0]


def union_find_groups(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_brand = {}
    for v, b in pairs:
        find(v)
        by_brand.setdefault(b, []).append(v)
    for vs in by_brand.values():
        for v in vs[1:]:
            ra, rb = find(vs[0]), find(v)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in parent:
        groups.setdefault(find(v), []).append(v)
    return {v: (min(g), len(g)) for g in groups.values() for v in g}


def test_vendor_groups_match_union_find(spark):
    # Made up for the test: a chain 1-2-3-4 through brands, a pair 7-9, a loner 5, and a null vendor.
    pairs = [(1, 100), (2, 100), (2, 101), (3, 101), (3, 102), (4, 102), (9, 200), (7, 200), (5, 300)]
    rows = [(v, "n", b, "d", "1", "1", "1", "750") for v, b in pairs] + [(None, "n", 100, "d", "1", "1", "1", "750")]
    prices = make_input(spark, "purchase_prices", rows)
    got = {r.VendorNumber: (r.GroupId, r.GroupSize) for r in connected_vendor_groups(prices).collect()}
    assert got == union_find_groups(pairs)


def test_csv_reader_binds_by_name_and_reads_missing_tokens(spark, scratch):
    path = os.path.join(scratch, "vendor_invoices.csv")
    with open(path, "w") as f:
        # Made up for the test: reordered and extra columns, a missing-value token and a doubled quote.
        f.write('Extra,PONumber,VendorName,VendorNumber,Dollars,Freight\n')
        f.write('z,7,"Acme ""Estate"", Inc",12,NA,1.5\n')
    df = read_input(spark, scratch, "vendor_invoices", fmt="csv")
    r = df.collect()[0]
    assert r.VendorNumber == 12 and r.VendorName == 'Acme "Estate", Inc' and r.Dollars is None
    raw = read_text_csv(spark, path)
    assert raw.columns[0] == "Extra"


def test_missing_column_fails_before_output(spark, scratch):
    path = os.path.join(scratch, "vendor_invoices.csv")
    with open(path, "w") as f:
        f.write("VendorNumber,VendorName\n1,A\n")
    with pytest.raises(MissingColumnsError):
        read_input(spark, scratch, "vendor_invoices", fmt="csv")


def test_publish_then_reload_round_trip(spark, small_dir, scratch):
    from supplyscope.jobs import raw_inputs

    counts = {r.table_name: r.row_count for r in refresh_vendor_tables(spark, raw_inputs(spark, small_dir), scratch).collect()}
    assert counts["vendor_tier_summary"] == 4 and counts["vendor_watchlist"] <= 25
    again = {r.table_name: r.row_count for r in refresh_vendor_tables(spark, raw_inputs(spark, small_dir), scratch).collect()}
    assert again == counts
    whole = {r.table_name: r.row_count for r in load_csv_folder(spark, f"{scratch}/csv", f"{scratch}/back").collect()}
    assert whole == counts
    folder = os.path.join(scratch, "csvs")
    os.makedirs(folder)
    for name in ("vendor_tier_summary", "category_performance_summary"):
        src = os.path.join(scratch, "csv", name)
        part = [p for p in os.listdir(src) if p.endswith(".csv")]
        with open(os.path.join(folder, f"{name.upper()} copy.csv"), "w") as out:
            header_written = False
            for p in sorted(part):
                lines = open(os.path.join(src, p)).read().splitlines()
                if not lines:
                    continue
                if not header_written:
                    out.write(lines[0] + "\n")
                    header_written = True
                out.write("\n".join(lines[1:]) + ("\n" if len(lines) > 1 else ""))
    for name in (".hidden.csv", "_notes.csv"):
        with open(os.path.join(folder, name), "w") as f:
            f.write("a\n1\n")
    loaded = {r.table_name: (r.row_count, r.column_count) for r in load_csv_folder(spark, folder, f"{scratch}/t").collect()}
    assert loaded == {
        "_notes": (1, 1),
        "vendor_tier_summary_copy": (4, 7),
        "category_performance_summary_copy": (counts["category_performance_summary"], 9),
    }
    assert spark.table("vendor_tier_summary_copy").count() == 4
    assert table_name_for("Vendor Watch List.CSV") == "vendor_watch_list"


def test_first_available_location_is_used(spark, small_dir, scratch):
    from supplyscope.sources.inputs import first_available_input

    df = first_available_input(spark, "vendor_invoices", [os.path.join(scratch, "missing"), small_dir])
    assert df.count() == spark.read.parquet(f"{small_dir}/vendor_invoices.parquet").count()
    with pytest.raises(FileNotFoundError):
        first_available_input(spark, "vendor_invoices", [os.path.join(scratch, "missing")])


def test_jobs_fall_back_to_samples(spark, small_dir, scratch):
    from supplyscope import jobs

    full = spark.read.parquet(f"{small_dir}/vendor_invoices.parquet")
    full.write.option("header", True).option("escape", '"').csv(f"{scratch}/vendor_invoices_sample.csv")
    want = jobs.vendor_freight(spark, small_dir).collect()
    assert want and sorted(jobs.vendor_freight(spark, scratch).collect(), key=str) == sorted(want, key=str)
    full.limit(0).write.parquet(f"{scratch}/vendor_invoices.parquet")
    assert not jobs.vendor_freight(spark, scratch).collect()  # a table goes before its sample


def test_vendor_groups_on_a_long_chain(spark):
    # Made up for the test: vendors 1..40 linked in a chain through shared brands, in scrambled order.
    import random

    order = list(range(1, 41))
    random.Random(5).shuffle(order)
    pairs = [(order[i], 1000 + i) for i in range(40)] + [(order[i + 1], 1000 + i) for i in range(39)]
    rows = [(v, "n", b, "d", "1", "1", "1", "750") for v, b in pairs]
    got = {r.VendorNumber: (r.GroupId, r.GroupSize) for r in connected_vendor_groups(make_input(spark, "purchase_prices", rows)).collect()}
    assert got == {v: (1, 40) for v in range(1, 41)}


def test_publish_counts_ignore_views_of_the_same_name(spark, small_dir, scratch):
    from supplyscope.jobs import raw_inputs

    # A temporary view that shadows a published table name must not change the counts.
    spark.createDataFrame([(1,)], "x int").createOrReplaceTempView("vendor_tier_summary")
    counts = {r.table_name: r.row_count for r in refresh_vendor_tables(spark, raw_inputs(spark, small_dir), scratch).collect()}
    spark.catalog.dropTempView("vendor_tier_summary")
    assert counts["vendor_tier_summary"] == 4
