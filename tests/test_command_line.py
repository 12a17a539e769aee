"""Commands: refresh from CSV, SQL over published tables, streams that resume."""

import os

import pytest

from helpers import rows_of
from supplyscope import jobs
from supplyscope.__main__ import available_queries, main
from supplyscope.sources.inputs import INPUT_TABLES


def test_refresh_from_csv_then_sql_without_raw_inputs(spark, small_dir, scratch):
    for table in INPUT_TABLES:
        raw = spark.read.parquet(f"{small_dir}/{table}.parquet")
        raw.write.option("header", True).option("escape", '"').csv(f"{scratch}/raw/{table}.csv")
    spark.sql("CREATE DATABASE IF NOT EXISTS command_line_test")
    out = f"{scratch}/published"
    assert main(["refresh", f"{scratch}/raw", out, "--format", "csv", "--database", "command_line_test"]) == 0
    statement = "SELECT VendorNumber, Revenue FROM vendor_performance_summary WHERE Revenue > 0"
    assert main(["sql", statement, out, "--out", f"{scratch}/result"]) == 0
    expected = jobs.vendor_performance_summary(spark, small_dir).where("Revenue > 0").select("VendorNumber", "Revenue")
    assert rows_of(spark.read.parquet(f"{scratch}/result")) == rows_of(expected)


def test_stream_job_resumes_and_reads_only_new_files(spark, small_dir, scratch):
    folder, state = f"{scratch}/raw/store_sales.parquet", f"{scratch}/state"
    sales = spark.read.parquet(f"{small_dir}/store_sales.parquet")
    for _ in range(2):
        sales.write.mode("append").parquet(folder)
        main(["query", "streaming_sales_summary", f"{scratch}/raw", "--state", state, "--out", f"{scratch}/result"])
    assert rows_of(spark.read.parquet(f"{scratch}/result")) == rows_of(
        jobs.streaming_sales_summary(spark, f"{scratch}/raw")
    )
    assert sorted(os.listdir(f"{state}/progress/commits"))[-1] == "1"  # one batch per delivery


def test_state_is_for_streams_only(small_dir):
    assert "raw_inputs" not in available_queries()
    with pytest.raises(SystemExit):
        main(["query", "purchase_summary", small_dir, "--state", "/nowhere"])
