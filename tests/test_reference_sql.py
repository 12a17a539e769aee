"""Each job against its reference SQL, run by DuckDB over the same tables."""

import os

import duckdb
import pytest

from helpers import norm, rows_of
from supplyscope import jobs
from supplyscope.reference_sql import available, reference_sql
from supplyscope.sources.inputs import INPUT_TABLES

# Jobs whose run is dominated by the shared vendor chain are checked on a
# representative subset in the odd-data run to keep the suite short.
ODD_SUBSET = [
    "purchase_summary", "sales_summary", "price_reference", "vendor_freight", "stock_reconciliation",
    "brand_inventory_exposure", "vendor_performance_refresh", "vendor_watchlist", "three_way_ranking",
    "invoice_purchase_reconciliation", "repeated_row_report", "vendor_name_conflicts",
    "purchase_sales_key_coverage", "unmatched_stock_descriptions", "vendor_lead_time_profile",
    "streaming_sales_summary", "live_vendor_profit",
]


def duck(folder):
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def compare(spark, folder, name, con):
    df = getattr(jobs, name)(spark, folder)
    cur = con.execute(reference_sql(name))
    cols = [c[0] for c in cur.description]
    assert cols == df.columns, name
    key = lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)
    expected = sorted((tuple(norm(x) for x in r) for r in cur.fetchall()), key=key)
    assert rows_of(df) == expected, name


@pytest.fixture(scope="module")
def small_con(small_dir):
    return duck(small_dir)


@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, small_dir, small_con, name):
    compare(spark, small_dir, name, small_con)


@pytest.mark.parametrize("name", ODD_SUBSET)
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, name):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows folder")
    compare(spark, folder, name, duck(folder))
