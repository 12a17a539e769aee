"""Raw lines turned once into typed tables that are split by month.

Raw exports hold numbers and dates as text, which every job parses again over
all months. The typed tables hold the same lines with real numbers and dates, and
a job that asks for one month reads only that month's files. A value that is no
number or date becomes null and is kept as text beside its line, so nothing gets
lost unseen.

A run writes new files and makes them current at its end; readers see the tables
of the last complete run, so a rerun replaces lines and never doubles them.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from supplyscope.functions.cleaning import MEASURE_TYPE, parse_timestamp
from supplyscope.functions.metrics import money
from supplyscope.operators.quality import DATE_COLUMNS, MEASURE_COLUMNS, unparseable
from supplyscope.plans.deliveries import current_version, publish_version

#: The date that decides a line's month, and the columns that add up to its units and value.
MONTH_OF = {"purchases": "PODate", "store_sales": "SalesDate", "vendor_invoices": "InvoiceDate"}
SUMS = {"purchases": ("Quantity", "Dollars"), "store_sales": ("SalesQuantity", "SalesDollars"), "vendor_invoices": ("Quantity", "Dollars")}


def typed_lines(lines: DataFrame, date_column: str) -> DataFrame:
    """Every line with its text measures as decimals and its text dates as timestamps, plus LostValues and Month.

    LostValues lists column and text of values that are neither blank nor
    valid; it is null for a faultless line. Month is the first day of the
    month of ``date_column``, null without a valid date. Other columns stay.
    """
    text = {name for name, kind in lines.dtypes if kind == "string"}
    columns, lost = [], []
    for name in lines.columns:
        column = F.col(f"`{name}`")
        if name in text & (MEASURE_COLUMNS | DATE_COLUMNS):
            fault = F.struct(F.lit(name).alias("column_name"), column.alias("text"))
            lost.append(F.when(unparseable(name, column, True), fault))
            column = column.try_cast(MEASURE_TYPE) if name in MEASURE_COLUMNS else parse_timestamp(column)
        columns.append(column.alias(name))
    faults = F.array_compact(F.array(*lost)) if lost else F.lit(None).cast("array<struct<column_name:string,text:string>>")
    day = parse_timestamp(date_column) if date_column in text else F.col(date_column)
    return lines.select(*columns, F.when(F.size(faults) > 0, faults).alias("LostValues"), F.trunc(day.cast("date"), "month").alias("Month"))


def write_typed_tables(spark: SparkSession, store_dir: str, inputs: Mapping[str, DataFrame]) -> None:
    """Write the typed tables of ``inputs`` (those of :data:`MONTH_OF`) and the table ``lost_values``.

    Lines are gathered by month before they are written, so a month has few
    files; adaptive execution splits a month that is too large for one task.
    ``lost_values`` has one row per lost value: table_name, Month, column_name,
    text and line, the typed line as JSON.
    """
    folder = f"{store_dir.rstrip('/')}/data/{uuid.uuid4().hex}"
    faults, schemas = [], {}
    for table, date_column in MONTH_OF.items():
        typed = typed_lines(inputs[table], date_column)
        schemas[table] = typed.schema.jsonValue()
        typed.hint("rebalance", "Month").write.partitionBy("Month").parquet(f"{folder}/{table}")
        faulty = spark.read.schema(typed.schema).parquet(f"{folder}/{table}").where("LostValues is not null")
        line = F.to_json(F.struct(*(F.col(f"`{c}`") for c in inputs[table].columns)), {"ignoreNullFields": "false"})
        faults.append(faulty.select(F.lit(table).alias("table_name"), "Month", F.inline("LostValues"), line.alias("line")))
    lost = reduce(DataFrame.unionByName, faults)
    lost.write.parquet(f"{folder}/lost_values")
    schemas["lost_values"] = lost.schema.jsonValue()
    publish_version(spark, store_dir, {"number": current_version(spark, store_dir)["number"] + 1, "tables": folder, "schemas": schemas})


def read_typed(spark: SparkSession, store_dir: str, table: str) -> DataFrame:
    """A typed table, or ``lost_values``, as the last complete run wrote it; a table without lines has no files but its schema."""
    version = current_version(spark, store_dir)
    return spark.read.schema(StructType.fromJson(version["schemas"][table])).parquet(f"{version['tables']}/{table}")


def typed_table_totals(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per typed table and month: lines, lost values, lines with any, and the sums of units and value."""
    parts = []
    for table, (units, value) in SUMS.items():
        totals = read_typed(spark, store_dir, table).groupBy("Month").agg(
            F.count("*").alias("row_count"),
            F.coalesce(F.sum(F.size("LostValues").cast("bigint") * F.col("LostValues").isNotNull().cast("int")), F.lit(0)).alias("lost_values"),
            F.count("LostValues").alias("faulty_lines"),
            money(F.coalesce(F.sum(units), F.lit(0))).alias("Units"),
            money(F.coalesce(F.sum(value), F.lit(0))).alias("Value"),
        )
        parts.append(totals.select(F.lit(table).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)
