"""Reconciliations and coverage checks between the inputs.

Outer matches between inputs are written as a union of both sides reduced
by the match key: one shuffle with map-side partial sums, null keys matching
each other, and no row pairs ever formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyscope.functions.cleaning import MEASURE_TYPE, UNCLASSIFIED_LABEL, clean_label, is_present, parse_measure
from supplyscope.functions.metrics import as_double, money
from supplyscope.operators.summaries import KEY, purchase_lines

MATCH_TOLERANCE = 0.01


def invoice_purchase_reconciliation(
    purchases: DataFrame, invoices: DataFrame, tolerance: float = MATCH_TOLERANCE
) -> DataFrame:
    """Invoiced value against purchase-line value per (vendor, order).

    Status is ``no_invoice`` when the order has no invoice row, ``no_lines``
    when it has no purchase line, ``match`` when the two values differ by at
    most ``tolerance``, else ``mismatch``.
    """
    zero = F.lit(0).cast(MEASURE_TYPE)
    lines = purchases.where(is_present("PONumber")).select(
        "VendorNumber", "PONumber",
        parse_measure("Dollars").alias("line"), zero.alias("inv"), zero.alias("freight"),
        F.lit(1).alias("has_line"), F.lit(0).alias("has_inv"),
    )
    bills = invoices.where(is_present("PONumber")).select(
        "VendorNumber", "PONumber",
        zero.alias("line"), parse_measure("Dollars").alias("inv"), parse_measure("Freight").alias("freight"),
        F.lit(0).alias("has_line"), F.lit(1).alias("has_inv"),
    )
    per_order = lines.unionByName(bills).groupBy("VendorNumber", "PONumber").agg(
        F.sum("line").alias("LineDollars"),
        F.sum("inv").alias("InvoiceDollars"),
        F.sum("freight").alias("Freight"),
        F.max("has_line").alias("has_line"),
        F.max("has_inv").alias("has_inv"),
    )
    gap = F.abs(F.col("LineDollars") - F.col("InvoiceDollars"))
    status = (
        F.when(F.col("has_inv") == 0, "no_invoice")
        .when(F.col("has_line") == 0, "no_lines")
        .when(gap <= F.lit(tolerance), "match")
        .otherwise("mismatch")
    )
    return per_order.select(
        "VendorNumber",
        "PONumber",
        money("LineDollars").alias("LineDollars"),
        money("InvoiceDollars").alias("InvoiceDollars"),
        money("Freight").alias("Freight"),
        status.alias("Status"),
    )


def _keys(df: DataFrame, vendor: str = "VendorNumber") -> DataFrame:
    """Distinct cleaned keys of a table (cleaning runs on distinct raw keys)."""
    raw = df.select(F.col(vendor).alias("VendorNumber"), "Brand", F.col("Classification").alias("raw")).distinct()
    return raw.select(
        "VendorNumber", "Brand", clean_label("raw", UNCLASSIFIED_LABEL).alias("Classification")
    ).distinct()


def purchase_sales_key_coverage(purchases: DataFrame, sales: DataFrame, prices: DataFrame) -> DataFrame:
    """Per vendor: keys bought and sold, bought only, sold only, and without a price entry."""
    flags = (
        _keys(purchases).select(*KEY, F.lit(1).alias("p"), F.lit(0).alias("s"), F.lit(0).alias("pr"))
        .unionByName(_keys(sales, "VendorNo").select(*KEY, F.lit(0).alias("p"), F.lit(1).alias("s"), F.lit(0).alias("pr")))
        .unionByName(_keys(prices).select(*KEY, F.lit(0).alias("p"), F.lit(0).alias("s"), F.lit(1).alias("pr")))
    )
    per_key = flags.groupBy(*KEY).agg(F.max("p").alias("p"), F.max("s").alias("s"), F.max("pr").alias("pr"))
    traded = per_key.where((F.col("p") == 1) | (F.col("s") == 1))
    return traded.groupBy("VendorNumber").agg(
        F.count_if((F.col("p") == 1) & (F.col("s") == 1)).cast("bigint").alias("BothKeys"),
        F.count_if((F.col("p") == 1) & (F.col("s") == 0)).cast("bigint").alias("PurchaseOnlyKeys"),
        F.count_if((F.col("p") == 0) & (F.col("s") == 1)).cast("bigint").alias("SalesOnlyKeys"),
        F.count_if(F.col("pr") == 0).cast("bigint").alias("UnpricedKeys"),
    )


def unmatched_stock_descriptions(
    purchases: DataFrame, sales: DataFrame, price_reference: DataFrame, stock: DataFrame
) -> DataFrame:
    """Priced keys whose price description finds no stock row of a stocked brand.

    StockDescriptions counts the brand's stock descriptions and
    EndingUnitsMissed sums their closing units: the stock the key does not
    see because the spellings differ.
    """
    traded = _keys(purchases).unionByName(_keys(sales, "VendorNo")).distinct()
    t = traded.alias("t")
    p = price_reference.alias("p")
    priced = t.join(
        p,
        F.col("t.VendorNumber").eqNullSafe(F.col("p.VendorNumber"))
        & F.col("t.Brand").eqNullSafe(F.col("p.Brand"))
        & (F.col("t.Classification") == F.col("p.Classification")),
        "inner",
    ).select("t.VendorNumber", "t.Brand", "t.Classification", F.col("p.Description").alias("PriceDescription"))
    per_brand = stock.groupBy("Brand").agg(
        F.count(F.lit(1)).alias("StockDescriptions"), F.sum("EndingInventoryUnits").alias("EndingUnitsMissed")
    )
    stocked = priced.join(per_brand, "Brand", "inner")
    s = stock.select("Brand", F.col("Description").alias("PriceDescription"))
    missed = stocked.join(s, ["Brand", "PriceDescription"], "left_anti")
    return missed.select(
        *KEY,
        "PriceDescription",
        F.col("StockDescriptions").cast("bigint").alias("StockDescriptions"),
        money("EndingUnitsMissed").alias("EndingUnitsMissed"),
    )


def vendor_lead_time_profile(purchases: DataFrame) -> DataFrame:
    """Per vendor: valid and invalid lead-time lines and the lead-day distribution.

    Lines are first counted per vendor and lead days, a plain hash aggregation
    that leaves a few hundred rows per vendor. The median is Spark's exact
    ``percentile`` with linear interpolation, weighted by those counts.
    """
    counted = purchase_lines(purchases).groupBy("VendorNumber", "LeadDays").agg(F.count(F.lit(1)).alias("_lines"))
    valid = F.col("LeadDays").isNotNull()
    agg = counted.groupBy("VendorNumber").agg(
        F.sum(F.when(valid, F.col("_lines")).otherwise(0)).alias("ValidLines"),
        F.sum(F.when(valid, 0).otherwise(F.col("_lines"))).alias("InvalidLines"),
        F.sum(F.col("LeadDays") * F.col("_lines")).alias("_sum"),
        F.min("LeadDays").alias("MinLeadDays"),
        F.percentile(F.col("LeadDays"), 0.5, F.col("_lines")).alias("MedianLeadDays"),
        F.max("LeadDays").alias("MaxLeadDays"),
    )
    return agg.select(
        "VendorNumber",
        F.col("ValidLines").cast("bigint").alias("ValidLines"),
        F.col("InvalidLines").cast("bigint").alias("InvalidLines"),
        F.when(F.col("ValidLines") > 0, as_double(F.col("_sum")) / as_double(F.col("ValidLines")))
        .otherwise(F.lit(0.0))
        .alias("AvgLeadDays"),
        F.col("MinLeadDays").cast("bigint").alias("MinLeadDays"),
        F.col("MedianLeadDays").cast("double").alias("MedianLeadDays"),
        F.col("MaxLeadDays").cast("bigint").alias("MaxLeadDays"),
    )


def freight_rate_by_vendor(vendor_freight: DataFrame) -> DataFrame:
    """Freight as a percent of invoiced value; null when nothing was invoiced."""
    return vendor_freight.select(
        "VendorNumber",
        "FreightCost",
        "InvoiceValue",
        F.when(
            F.col("InvoiceValue") > 0, as_double(F.col("FreightCost")) / as_double(F.col("InvoiceValue")) * 100
        ).alias("FreightRatePct"),
    )


def price_list_markup(price_reference: DataFrame) -> DataFrame:
    """List margin between reference retail and purchase price, per key."""
    retail = F.col("ReferenceRetailPrice")
    return price_reference.select(
        *KEY,
        "ReferenceRetailPrice",
        "ReferencePurchasePrice",
        F.when(retail > 0, (retail - F.col("ReferencePurchasePrice")) / retail * 100).alias("MarkupPct"),
    )
