"""Running summaries over inputs that arrive as a stream of files.

Each summary turns the lines of a batch into sums per key, which
:mod:`supplyscope.streaming.totals` adds to those of earlier batches. Offsets
and totals live on shared storage, so a query stopped at any point resumes
where it left off and every row is counted once.

No watermark is set: late rows still update their own key or day, and no
row is ever dropped. What is stored grows with the number of keys (vendor-days,
orders), not with the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.functions.cleaning import MEASURE_TYPE, UNCLASSIFIED_LABEL, clean_label, is_present, parse_measure
from supplyscope.functions.metrics import guarded_ratio, money
from supplyscope.operators.summaries import KEY, purchase_lines, sales_lines
from supplyscope.sources.inputs import input_path, require_columns


def _as_glob(path: str) -> str:
    """The same path written as a glob (last character as a one-letter class).

    The file stream source needs a folder or a glob; a glob covers both a
    single file and a folder of files.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def stream_input(
    spark: SparkSession, data_dir: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A raw input read as a stream of Parquet files, schema taken from the files."""
    path = input_path(data_dir, table)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(_as_glob(path))
    require_columns(df, table)
    return df


def in_money(totals: DataFrame) -> DataFrame:
    """``totals`` with its sums rounded as published; stored ones keep all decimals, so batches don't matter."""
    return totals.select(*(money(c).alias(c) if t.startswith("decimal") else c for c, t in totals.dtypes))


def running_sales_summary(sales: DataFrame) -> DataFrame:
    """Per-key SalesQuantity, Revenue and ExciseTax."""
    lines = sales_lines(sales).select(
        "VendorNumber", "Brand", clean_label("RawClassification", UNCLASSIFIED_LABEL).alias("Classification"),
        "SalesQuantity", "SalesDollars", "ExciseTax",
    )
    return lines.groupBy(*KEY).agg(
        F.sum("SalesQuantity").alias("SalesQuantity"),
        F.sum("SalesDollars").alias("Revenue"),
        F.sum("ExciseTax").alias("ExciseTax"),
    )


def running_purchase_summary(purchases: DataFrame) -> DataFrame:
    """Per-key purchase quantities, cost, order lines and lead-time sums."""
    lines = purchase_lines(purchases).select(
        "VendorNumber", "Brand", clean_label("RawClassification", UNCLASSIFIED_LABEL).alias("Classification"),
        "Quantity", "Dollars", "HasOrder", "LeadDays",
    )
    return lines.groupBy(*KEY).agg(
        F.sum("Quantity").alias("PurchaseQuantity"),
        F.sum("Dollars").alias("PurchaseCost"),
        F.count_if("HasOrder").cast("bigint").alias("PurchaseLineCount"),
        F.coalesce(F.sum("LeadDays"), F.lit(0)).cast("bigint").alias("LeadDaySum"),
        F.count("LeadDays").cast("bigint").alias("LeadDayCount"),
    )


def daily_vendor_revenue(sales: DataFrame) -> DataFrame:
    """Revenue, units and lines per (vendor, calendar day of sale).

    Rows without a sale time are left out; a late row updates its own day.
    """
    dated = sales.where(F.col("SalesDate").isNotNull()).select(
        F.col("VendorNo").alias("VendorNumber"),
        F.to_date("SalesDate").alias("SaleDay"),
        parse_measure("SalesDollars").alias("SalesDollars"),
        parse_measure("SalesQuantity").alias("SalesQuantity"),
    )
    return dated.groupBy("VendorNumber", "SaleDay").agg(
        F.sum("SalesDollars").alias("Revenue"),
        F.sum("SalesQuantity").alias("Units"),
        F.count(F.lit(1)).cast("bigint").alias("Lines"),
    )


def freight_partials(invoices: DataFrame) -> DataFrame:
    """Per (vendor, order) freight and invoice value of a batch of invoices."""
    return invoices.groupBy(
        "VendorNumber", F.when(is_present("PONumber"), F.col("PONumber")).alias("PONumber")
    ).agg(
        F.sum(parse_measure("Freight")).alias("Freight"),
        F.sum(parse_measure("Dollars")).alias("Dollars"),
    )


def freight_by_vendor(orders: DataFrame) -> DataFrame:
    """Vendor FreightCost, InvoiceValue and distinct order count from running totals per order."""
    return orders.groupBy("VendorNumber").agg(
        money(F.sum("Freight")).alias("FreightCost"),
        money(F.sum("Dollars")).alias("InvoiceValue"),
        F.count_distinct("PONumber").cast("bigint").alias("InvoiceCount"),
    )


def trade_lines(purchases: DataFrame, sales: DataFrame, invoices: DataFrame) -> DataFrame:
    """Purchases, sales and invoices as one stream of money per vendor, so that they share one progress."""
    none = F.lit(0).cast(MEASURE_TYPE)

    def money_of(lines: DataFrame, vendor: str, trades: int, **measures: str) -> DataFrame:
        amounts = [(parse_measure(measures[c]) if c in measures else none).alias(c) for c in ("Revenue", "PurchaseCost", "FreightCost")]
        return lines.select(F.col(vendor).alias("VendorNumber"), *amounts, F.lit(trades).cast("bigint").alias("TradeLines"))

    return (
        money_of(purchases, "VendorNumber", 1, PurchaseCost="Dollars")
        .unionByName(money_of(sales, "VendorNo", 1, Revenue="SalesDollars"))
        .unionByName(money_of(invoices, "VendorNumber", 0, FreightCost="Freight"))
    )


def running_vendor_money(lines: DataFrame) -> DataFrame:
    """Per vendor the sums of :func:`trade_lines` and the number of purchase and sales lines."""
    amounts = [F.sum(c).alias(c) for c in ("Revenue", "PurchaseCost", "FreightCost")]
    return lines.groupBy("VendorNumber").agg(*amounts, F.sum("TradeLines").alias("TradeLines"))


def live_vendor_profit(totals: DataFrame) -> DataFrame:
    """Profit after freight of every vendor that was bought from or sold, from its running totals.

    Freight lowers the profit only of a known vendor with positive purchase
    cost, as in the vendor roll-up. Freight of a vendor without such lines is
    kept and counts once they come.
    """
    bears_freight = F.col("VendorNumber").isNotNull() & (F.col("PurchaseCost") > 0)
    profit = money(F.col("Revenue") - F.col("PurchaseCost") - F.when(bears_freight, F.col("FreightCost")).otherwise(0))
    return in_money(totals).where("TradeLines > 0").select(
        "VendorNumber", "Revenue", "PurchaseCost", "FreightCost", profit.alias("AdjustedProfit"),
        (guarded_ratio(profit, F.col("Revenue")) * 100).alias("AdjustedMarginPct"),
    )
