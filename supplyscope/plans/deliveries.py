"""Published vendor tables kept up to date as raw lines are delivered.

A delivery's lines are reduced to summaries per key and kept in buckets of
vendors. Only the vendors that it touches are worked out again, from their own
summaries; all other brand rows stay in the files they are in. The six tables
follow from the brand rows, since ranks and shares depend on every vendor.

Every delivery writes new files only. A version, written last, names the files
that belong together, so readers see all tables as they were before a delivery
or all as they are after it. A delivery that stopped half-way leaves files that
no version names, and can simply be applied again.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.functions.cleaning import clean_label, is_present, parse_measure
from supplyscope.functions.metrics import money
from supplyscope.operators import summaries as S
from supplyscope.plans.analytics import InputSummaries, brand_rows_from_summaries, vendor_tables_from_rows
from supplyscope.plans.refresh import published_tables

#: Buckets of vendors; a delivery rewrites those that hold a touched vendor.
BUCKETS = 32

#: Lines delivered bit by bit, and tables that come whole.
LINE_TABLES = ("purchases", "store_sales", "vendor_invoices")
WHOLE_TABLES = ("purchase_prices", "begin_inventory", "end_inventory")


def current_version(spark: SparkSession, store_dir: str) -> dict:
    """What the latest complete version names: applied deliveries, summary folders, brand rows by bucket, and tables."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    pattern = hadoop.Path(f"{store_dir.rstrip('/')}/versions/*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    numbers = [int(f.getPath().getParent().getName()) for f in found]
    if not numbers:
        return {"number": 0, "applied": [], "summaries": [], "rows": {}, "whole": None, "tables": None}
    return json.loads(spark.read.text(f"{store_dir.rstrip('/')}/versions/{max(numbers)}").first()[0])


def publish_version(spark: SparkSession, store_dir: str, version: Mapping) -> None:
    """Let readers see ``version`` from now on; its files are complete."""
    # the success marker is written after the content, and readers look for the marker
    text = spark.createDataFrame([(json.dumps(version),)], "value string").coalesce(1)
    text.write.mode("overwrite").text(f"{store_dir.rstrip('/')}/versions/{version['number']}")


def read_delivered(spark: SparkSession, store_dir: str, name: str) -> DataFrame:
    """A published table as the latest complete version has it."""
    return spark.read.parquet(f"{current_version(spark, store_dir)['tables']}/{name}")


def _bucket() -> Column:
    return F.pmod(F.hash("VendorNumber"), F.lit(BUCKETS)).alias("bucket")


def _orders(invoices: DataFrame) -> DataFrame:
    """Freight and value per vendor and order, which later deliveries of the same order add to."""
    orders = invoices.groupBy("VendorNumber", F.when(is_present("PONumber"), F.col("PONumber")).alias("PONumber"), "VendorName").agg(
        F.sum(parse_measure("Freight")).alias("Freight"), F.sum(parse_measure("Dollars")).alias("Dollars")
    )
    return orders.withColumn("VendorName", clean_label("VendorName"))


def _merged(parts: DataFrame) -> DataFrame:
    """Summaries of several deliveries as one: sums add up, of the labels the smallest stays."""
    labels = ("VendorName", "Description")
    values = [c for c in parts.columns if c not in (*S.KEY, *labels, "bucket")]
    types = dict(parts.dtypes)
    return parts.groupBy(*S.KEY).agg(*(F.min(c).alias(c) for c in labels), *(F.sum(c).cast(types[c]).alias(c) for c in values))


def _freight(orders: DataFrame) -> DataFrame:
    return orders.groupBy("VendorNumber").agg(
        F.min("VendorName").alias("VendorName"),
        money(F.sum("Freight")).alias("FreightCost"),
        money(F.sum("Dollars")).alias("InvoiceValue"),
        F.count_distinct("PONumber").alias("InvoiceCount"),
    )


def apply_delivery(spark: SparkSession, store_dir: str, name: str, inputs: Mapping[str, DataFrame]) -> int:
    """Bring the published tables up to date with a delivery; the number of vendors among its lines.

    ``inputs`` has new lines of purchases, sales and invoices. Price list and
    stock snapshots come whole: the first delivery must have all three, and a
    later one that brings them replaces them and works out every vendor again.
    A ``name`` that was applied before changes nothing and gives 0.
    """
    version = current_version(spark, store_dir)
    if name in version["applied"]:
        return 0
    folder = f"{store_dir.rstrip('/')}/data/{uuid.uuid4().hex}"
    whole = folder if all(t in inputs for t in WHOLE_TABLES) else version["whole"]
    if whole is None:
        raise ValueError(f"the first delivery must bring {', '.join(WHOLE_TABLES)}")
    if whole == folder:
        S.price_reference(inputs["purchase_prices"]).write.parquet(f"{whole}/prices")
        S.stock_reconciliation(inputs["begin_inventory"], inputs["end_inventory"]).write.parquet(f"{whole}/stock")

    summarize = dict(zip(LINE_TABLES, (S.purchase_summary, S.sales_summary, _orders)))
    for table, summary in summarize.items():
        summary(inputs[table]).select("*", _bucket()).repartition("bucket").write.partitionBy("bucket").parquet(f"{folder}/{table}")
    new = {t: spark.read.schema(summarize[t](inputs[t]).select("*", _bucket()).schema).parquet(f"{folder}/{t}") for t in LINE_TABLES}
    vendors = new["purchases"].select("VendorNumber", "bucket")
    for table in LINE_TABLES[1:]:
        vendors = vendors.union(new[table].select("VendorNumber", "bucket"))
    vendors.distinct().write.parquet(f"{folder}/touched")
    vendors = spark.read.parquet(f"{folder}/touched")
    count = vendors.count()
    everyone = whole == folder and version["summaries"]
    buckets = list(range(BUCKETS)) if everyone else sorted(r.bucket for r in vendors.select("bucket").distinct().collect())

    t = vendors.select(F.col("VendorNumber").alias("_vendor"))

    def touched(rows: DataFrame, how: str = "left_semi") -> DataFrame:
        if everyone:
            return rows if how == "left_semi" else rows.limit(0)
        return rows.join(t, F.col("VendorNumber").eqNullSafe(F.col("_vendor")), how)

    folders = [*version["summaries"], folder]

    def all_parts(table: str) -> DataFrame:
        parts = None
        for f in folders:  # one folder per delivery; only the touched buckets' files are read
            part = spark.read.schema(new[table].schema).parquet(f"{f}/{table}").where(F.col("bucket").isin(buckets))
            parts = part if parts is None else parts.unionByName(part)
        return touched(parts)

    summaries = InputSummaries(
        purchases=_merged(all_parts("purchases")), sales=_merged(all_parts("store_sales")), freight=_freight(all_parts("vendor_invoices")),
        prices=spark.read.parquet(f"{whole}/prices"), stock=spark.read.parquet(f"{whole}/stock"),
    )
    rows = brand_rows_from_summaries(summaries)
    old = [version["rows"][str(b)] for b in buckets if str(b) in version["rows"]]
    if old:
        rows = rows.unionByName(touched(spark.read.parquet(*old), "left_anti"))
    rows.select("*", _bucket()).repartition("bucket").write.partitionBy("bucket").parquet(f"{folder}/rows")
    held = {r.bucket for r in spark.read.parquet(f"{folder}/rows").select("bucket").distinct().collect()} if not rows.isEmpty() else set()
    kept = {b: path for b, path in version["rows"].items() if int(b) not in buckets}
    located = kept | {str(b): f"{folder}/rows/bucket={b}" for b in held}

    every = spark.read.parquet(*located.values()) if located else rows
    for table, df in published_tables(vendor_tables_from_rows(every)).items():
        df.write.parquet(f"{folder}/tables/{table}")
    following = {
        "number": version["number"] + 1, "applied": [*version["applied"], name], "summaries": folders, "rows": located, "whole": whole, "tables": f"{folder}/tables",
    }
    publish_version(spark, store_dir, following)
    return count
