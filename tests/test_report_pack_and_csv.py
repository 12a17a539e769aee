"""SQL report files over published tables, and the chain from raw CSV files to SQL tables."""

import csv
import os

import pytest

from helpers import TABLE_COLUMNS, rows_of
from supplyscope import jobs
from supplyscope.__main__ import main
from supplyscope.plans import refresh
from supplyscope.plans import reports as Q
from supplyscope.plans.refresh import TIER_WATCHLIST_SQL, read_published, refresh_vendor_tables, run_sql
from supplyscope.plans.report_pack import run_report_pack, split_statements
from supplyscope.sources.inputs import read_text_csv
from test_hand_case import BEGIN, END, INVOICES, PRICES, PURCHASES, SALES


def test_statements_end_at_plain_semicolons_only():
    text = """-- one; comment
    SELECT ';' AS a, "x;y", `b;c` /* two; lines
    ; */ FROM t; ;; -- nothing here;
    SELECT 'it''s; \\'fine\\';' ; SELECT 1 - -1"""
    first, second, third = split_statements(text)
    assert first.startswith("SELECT ';' AS a") and first.endswith("FROM t") and "lines" not in first
    assert second == "SELECT 'it''s; \\'fine\\';'" and third == "SELECT 1 - -1"
    assert split_statements(" -- only a comment\n;") == []


@pytest.fixture(scope="module")
def published(spark, small_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("published"))
    refresh_vendor_tables(spark, jobs.raw_inputs(spark, small_dir), folder)
    return folder


def test_default_reports_equal_the_report_jobs(spark, published, scratch):
    totals = run_report_pack(spark, published, scratch).collect()
    summary, classes = (read_published(spark, t, published) for t in ("vendor_performance_summary", "category_performance_summary"))
    wanted = [
        Q.executive_kpis(summary), Q.vendor_scorecard_report(summary), Q.top_performers(summary), Q.commercial_review(summary),
        Q.cost_heavy_suppliers(summary), Q.purchase_sales_imbalance(summary), Q.category_contribution(classes), Q.three_way_ranking(summary),
    ]
    assert [r.report_no for r in totals] == list(range(1, 9)) and totals[5].revenue is None
    for total, want in zip(totals, wanted):
        saved = spark.read.option("header", True).option("inferSchema", True).csv(f"{scratch}/report_{total.report_no}")
        assert saved.columns == want.columns and total.row_count == want.count()
        assert [[str(v) if isinstance(v, str) or v is None else pytest.approx(float(v), abs=0.011) for v in r] for r in saved.collect()] == [
            [str(v) if isinstance(v, str) or v is None else float(v) for v in r] for r in want.collect()
        ]


def test_sql_reads_published_tables_and_leaves_no_views(spark, published):
    before = {t.name for t in spark.catalog.listTables() if t.isTemporary}
    tiers = run_sql(spark, published, TIER_WATCHLIST_SQL).collect()
    assert sum(r.vendors for r in tiers) == read_published(spark, "vendor_performance_summary", published).count()
    assert {t.name for t in spark.catalog.listTables() if t.isTemporary} == before


def test_line_breaks_in_fields_survive(spark, scratch):
    lines = [(str(i), f'Gin "Old\nTom", {i}', "10.5") for i in range(5)]  # made-up purchase lines
    with open(f"{scratch}/lines.csv", "w", newline="") as out:
        csv.writer(out).writerows([("Brand", "Description", "Dollars"), *lines])
    assert sorted(map(tuple, read_text_csv(spark, f"{scratch}/lines.csv").collect())) == lines


def test_large_tables_are_written_as_several_csv_files(spark, scratch, monkeypatch):
    monkeypatch.setattr(refresh, "ROWS_PER_CSV_FILE", 4)
    lines = [(i, f'Gin "Old\nTom", {i}') for i in range(10)]  # made-up purchase lines
    refresh.write_csv(spark.createDataFrame(lines, "Brand int, Description string").coalesce(1), f"{scratch}/csv/lines")
    assert len([f for f in os.listdir(f"{scratch}/csv/lines") if f.endswith(".csv")]) == 3
    assert sorted((int(r.Brand), r.Description) for r in read_text_csv(spark, f"{scratch}/csv/lines").collect()) == lines


def test_from_raw_csv_to_sql_tables(spark, scratch):
    tables = {
        "purchases": ("purchases", PURCHASES), "store_sales": ("sales", SALES), "purchase_prices": ("purchase_prices", PRICES),
        "vendor_invoices": ("vendor_invoice", INVOICES), "begin_inventory": ("begin_inventory", BEGIN), "end_inventory": ("end_inventory_sample", END),
    }
    raw, late = f"{scratch}/raw", f"{scratch}/late"
    for table, (name, rows) in tables.items():
        folder = late if table == "vendor_invoices" else raw
        os.makedirs(folder, exist_ok=True)
        with open(f"{folder}/{name}.csv", "w", newline="") as out:
            rows = [[v.replace("Gin", 'Gin, "Old\nTom"') if isinstance(v, str) else v for v in r] for r in rows]
            csv.writer(out).writerows([TABLE_COLUMNS[table], *rows])
    spark.sql("CREATE DATABASE IF NOT EXISTS raw_csv_test")
    for _ in range(2):  # a second run replaces everything
        assert main(["load-csv", f"{raw},{late}", f"{scratch}/out", "--database", "raw_csv_test"]) == 0
    for table, rows in {"vendor_performance_summary": 3, "vendor_brand_performance": 4, "vendor_category_performance": 4, "category_performance_summary": 2, "vendor_tier_summary": 4}.items():
        sums = spark.sql(f"SELECT count(*), sum(Revenue), sum(AdjustedProfit), sum(InventoryAtRisk) FROM raw_csv_test.{table}")
        assert rows_of(sums) == [(rows, 430, 75, 194)], table
    assert spark.sql("SELECT Description FROM raw_csv_test.vendor_brand_performance WHERE Brand = 10").first()[0] == 'Gin, "Old\nTom"'
    with pytest.raises(FileNotFoundError):
        main(["load-csv", raw, f"{scratch}/out"])
