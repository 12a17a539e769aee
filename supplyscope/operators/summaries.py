"""Per-key summaries of the raw inputs.

Every raw input is reduced before anything is joined: purchase and sales
lines to one row per vendor, brand and class, the price list to one reference
row per key, invoices to one freight row per vendor and each stock snapshot
to one row per brand and description.

Fact tables are reduced in two levels. The first level groups by the raw
keys and raw text labels with hash aggregation and map-side partial sums,
so the shuffle carries at most one row per key and label spelling per task.
Labels are then cleaned on that reduced data (the regular expression runs
once per distinct spelling, not once per line) and the second level merges
spellings that clean to the same key. Null keys group as equal throughout,
as ``groupBy`` does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyscope.functions.cleaning import (
    MEASURE_TYPE,
    UNCLASSIFIED_LABEL,
    clean_label,
    is_present,
    lead_days,
    parse_measure,
    parse_timestamp,
)
from supplyscope.functions.metrics import money
from supplyscope.sources.inputs import ORDER_COLUMN

KEY: tuple[str, ...] = ("VendorNumber", "Brand", "Classification")


def _sum0(c: str) -> Column:
    """Sum that is 0 rather than null over an empty or all-null group."""
    return F.coalesce(F.sum(c), F.lit(0))


def _labels_then_key(
    raw: DataFrame,
    keys: list[str],
    measures: dict[str, str],
) -> DataFrame:
    """Second level: clean the raw labels and merge spellings per key.

    ``raw`` has the key columns, ``RawClassification``, ``RawVendorName``,
    ``RawDescription`` and pre-aggregated measures. ``measures`` maps each
    output column to the pre-aggregated column to be summed. The vendor name
    and description kept for a key are the smallest cleaned spellings, a
    choice that does not depend on row order or partitioning.
    """
    cleaned = raw.select(
        *keys,
        clean_label("RawClassification", UNCLASSIFIED_LABEL).alias("Classification"),
        clean_label("RawVendorName").alias("VendorName"),
        clean_label("RawDescription").alias("Description"),
        *measures.values(),
    )
    return cleaned.groupBy(*keys, "Classification").agg(
        F.min("VendorName").alias("VendorName"),
        F.min("Description").alias("Description"),
        *[F.sum(src).alias(out) for out, src in measures.items()],
    )


def purchase_lines(purchases: DataFrame) -> DataFrame:
    """Typed purchase lines: parsed measures, order-line flag and lead days."""
    ordered = parse_timestamp("PODate")
    received = parse_timestamp("ReceivingDate")
    return purchases.select(
        "VendorNumber",
        "Brand",
        F.col("Classification").alias("RawClassification"),
        F.col("VendorName").alias("RawVendorName"),
        F.col("Description").alias("RawDescription"),
        F.col("PONumber"),
        F.col("PODate"),
        parse_measure("Quantity").alias("Quantity"),
        parse_measure("Dollars").alias("Dollars"),
        is_present("PONumber").alias("HasOrder"),
        lead_days(ordered, received).alias("LeadDays"),
    )


def purchase_summary(purchases: DataFrame) -> DataFrame:
    """One row per (VendorNumber, Brand, Classification) of the purchase lines.

    PurchaseQuantity and PurchaseCost sum Quantity and Dollars (bad values
    count 0, returns reduce the sums); PurchaseLineCount counts lines with an
    order number; LeadDaySum and LeadDayCount sum and count the valid lead
    times (0 when none).
    """
    lines = purchase_lines(purchases)
    raw = lines.groupBy(
        "VendorNumber", "Brand", "RawClassification", "RawVendorName", "RawDescription"
    ).agg(
        F.sum("Quantity").alias("q"),
        F.sum("Dollars").alias("d"),
        F.count_if("HasOrder").alias("n"),
        _sum0("LeadDays").alias("ls"),
        F.count("LeadDays").alias("lc"),
    )
    out = _labels_then_key(
        raw,
        ["VendorNumber", "Brand"],
        {
            "PurchaseQuantity": "q",
            "PurchaseCost": "d",
            "PurchaseLineCount": "n",
            "LeadDaySum": "ls",
            "LeadDayCount": "lc",
        },
    )
    return out.select(
        *KEY,
        "VendorName",
        "Description",
        money("PurchaseQuantity").alias("PurchaseQuantity"),
        money("PurchaseCost").alias("PurchaseCost"),
        F.col("PurchaseLineCount").cast("bigint").alias("PurchaseLineCount"),
        F.col("LeadDaySum").cast("bigint").alias("LeadDaySum"),
        F.col("LeadDayCount").cast("bigint").alias("LeadDayCount"),
    )


def sales_lines(sales: DataFrame) -> DataFrame:
    """Typed sales lines keyed by VendorNumber (the sales table's VendorNo)."""
    return sales.select(
        F.col("VendorNo").alias("VendorNumber"),
        "Brand",
        F.col("Classification").alias("RawClassification"),
        F.col("VendorName").alias("RawVendorName"),
        F.col("Description").alias("RawDescription"),
        parse_measure("SalesQuantity").alias("SalesQuantity"),
        parse_measure("SalesDollars").alias("SalesDollars"),
        parse_measure("ExciseTax").alias("ExciseTax"),
    )


def sales_summary(sales: DataFrame) -> DataFrame:
    """One row per (VendorNumber, Brand, Classification) of the sales lines.

    SalesQuantity, Revenue and ExciseTax sum the parsed line values; returns
    (negative lines) reduce them.
    """
    raw = (
        sales_lines(sales)
        .groupBy("VendorNumber", "Brand", "RawClassification", "RawVendorName", "RawDescription")
        .agg(
            F.sum("SalesQuantity").alias("q"),
            F.sum("SalesDollars").alias("r"),
            F.sum("ExciseTax").alias("t"),
        )
    )
    out = _labels_then_key(
        raw, ["VendorNumber", "Brand"], {"SalesQuantity": "q", "Revenue": "r", "ExciseTax": "t"}
    )
    return out.select(
        *KEY,
        "VendorName",
        "Description",
        money("SalesQuantity").alias("SalesQuantity"),
        money("Revenue").alias("Revenue"),
        money("ExciseTax").alias("ExciseTax"),
    )


def _mean(c: str) -> Column:
    """Mean as an exact decimal sum divided once in double."""
    return F.sum(c).cast("double") / F.count(F.lit(1)).cast("double")


def price_reference(prices: DataFrame) -> DataFrame:
    """One reference row per key of the supplier price list.

    ReferenceRetailPrice, ReferencePurchasePrice and VolumeML are means over
    all rows of the key, with unparseable values (``Unknown``, ``750mL``)
    counting as 0 and repeated rows counting each time. Description is the
    cleaned description of the key's first row in table order: it is the
    spelling later matched against the stock snapshots. When ``prices`` has
    no ``_order`` column the scan order of the rows is used.
    """
    order = F.col(ORDER_COLUMN) if ORDER_COLUMN in prices.columns else F.monotonically_increasing_id()
    rows = prices.select(
        "VendorNumber",
        "Brand",
        clean_label("Classification", UNCLASSIFIED_LABEL).alias("Classification"),
        clean_label("VendorName").alias("VendorName"),
        clean_label("Description").alias("Description"),
        parse_measure("Price").alias("Price"),
        parse_measure("PurchasePrice").alias("PurchasePrice"),
        parse_measure("Volume").alias("Volume"),
        order.alias("_pos"),
    )
    return rows.groupBy(*KEY).agg(
        F.min("VendorName").alias("VendorName"),
        F.min_by("Description", "_pos").alias("Description"),
        _mean("Price").alias("ReferenceRetailPrice"),
        _mean("PurchasePrice").alias("ReferencePurchasePrice"),
        _mean("Volume").alias("VolumeML"),
    )


def vendor_names(df: DataFrame, vendor_col: str = "VendorNumber") -> DataFrame:
    """Smallest cleaned VendorName per vendor, computed on distinct spellings.

    The spellings are first reduced by a hash aggregation; the choice among
    them uses ``min_by``, which the optimizer does not treat as indifferent
    to repeats, so the reduction is kept and the string comparison only
    sees distinct spellings, never the raw rows.
    """
    spellings = df.select(F.col(vendor_col).alias("VendorNumber"), F.col("VendorName").alias("raw")).distinct()
    cleaned = spellings.select("VendorNumber", clean_label("raw").alias("name"))
    return cleaned.groupBy("VendorNumber").agg(F.min_by("name", "name").alias("VendorName"))


def vendor_freight(invoices: DataFrame) -> DataFrame:
    """One row per vendor of the supplier invoices.

    FreightCost and InvoiceValue sum Freight and Dollars (a repeated invoice
    row counts each time); InvoiceCount counts distinct non-empty order
    numbers. Sums and the distinct count are hash aggregations; the name is
    reduced separately over distinct spellings (a second, two-column read of
    the invoices) and joined back per vendor. Keeping every step a plain
    hash aggregation avoids string aggregation buffers, which would sort
    the invoice rows of each task.
    """
    totals = invoices.groupBy("VendorNumber").agg(
        F.sum(parse_measure("Freight")).alias("FreightCost"),
        F.sum(parse_measure("Dollars")).alias("InvoiceValue"),
        F.count_distinct(F.when(is_present("PONumber"), F.col("PONumber"))).alias("InvoiceCount"),
    )
    names = vendor_names(invoices)
    joined = totals.join(names, totals.VendorNumber.eqNullSafe(names.VendorNumber), "left")
    return joined.select(
        totals.VendorNumber,
        names.VendorName,
        money(totals.FreightCost).alias("FreightCost"),
        money(totals.InvoiceValue).alias("InvoiceValue"),
        totals.InvoiceCount.cast("bigint").alias("InvoiceCount"),
    )


def stock_reconciliation(begin_inventory: DataFrame, end_inventory: DataFrame) -> DataFrame:
    """Opening and closing stock matched by (Brand, cleaned Description).

    Per snapshot, units sum onHand and retail value sums onHand x Price. A
    side with no rows gives 0 and a null Brand becomes 0. The outer match is
    a union of both snapshots reduced by key, which treats null keys as equal
    and needs one shuffle.
    """
    zero = F.lit(0).cast(MEASURE_TYPE)

    def side(df: DataFrame, opening: bool) -> DataFrame:
        units = parse_measure("onHand")
        value = units * parse_measure("Price")
        return df.select(
            F.coalesce(F.col("Brand"), F.lit(0).cast("bigint")).alias("Brand"),
            F.col("Description").alias("RawDescription"),
            (units if opening else zero).alias("bu"),
            (value if opening else zero.cast("decimal(37,8)")).alias("bv"),
            (zero if opening else units).alias("eu"),
            (zero.cast("decimal(37,8)") if opening else value).alias("ev"),
        )

    stacked = side(begin_inventory, True).unionByName(side(end_inventory, False))
    raw = stacked.groupBy("Brand", "RawDescription").agg(
        F.sum("bu").alias("bu"), F.sum("bv").alias("bv"), F.sum("eu").alias("eu"), F.sum("ev").alias("ev")
    )
    merged = raw.groupBy("Brand", clean_label("RawDescription").alias("Description")).agg(
        F.sum("bu").alias("bu"), F.sum("bv").alias("bv"), F.sum("eu").alias("eu"), F.sum("ev").alias("ev")
    )
    return merged.select(
        "Brand",
        "Description",
        money("bu").alias("BeginningInventoryUnits"),
        money("bv").alias("BeginningInventoryRetailValue"),
        money("eu").alias("EndingInventoryUnits"),
        money("ev").alias("EndingInventoryRetailValue"),
        money(F.col("eu") - F.col("bu")).alias("InventoryChangeUnits"),
    )
