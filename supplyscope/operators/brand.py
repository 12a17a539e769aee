"""Vendor-brand-class metrics: profitability, freight allocation and stock exposure.

The brand table has one row per key (VendorNumber, Brand, Classification)
bought or sold. It is built from the per-key summaries only, never from raw
lines, so every join here runs on reduced data:

* purchases and sales are outer-joined on the key (null keys match),
* the price list adds reference prices and its description (left join),
* each vendor's freight is spread over its rows by purchase cost,
* store stock is attached by brand and the price list's description.

Vendor-grain tables joined here hold one row per vendor; adaptive execution
turns those joins into broadcasts at run time when the measured side is
small, and otherwise keeps a shuffle join whose skewed partitions it splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyscope.functions.cleaning import UNKNOWN_LABEL
from supplyscope.functions.metrics import as_double, clip_at_zero, guarded_ratio, money
from supplyscope.operators.summaries import KEY


def _zero() -> Column:
    return F.lit(0).cast("decimal(38,4)")


# Published column order of the vendor-brand-class table.
BRAND_TABLE_COLUMNS: tuple[str, ...] = (
    "VendorNumber", "VendorName", "Brand", "Description", "Classification",
    "PurchaseQuantity", "SalesQuantity", "PurchaseCost", "Revenue", "GrossProfit",
    "GrossMarginPct", "AllocatedFreight", "AdjustedProfit", "AdjustedMarginPct", "ExciseTax",
    "AvgUnitCost", "AvgUnitRevenue", "ReferencePurchasePrice", "ReferenceRetailPrice", "VolumeML",
    "AvgLeadDays", "StockTurnover", "SellThroughRate", "SalesToPurchaseRatio",
    "BeginningInventoryUnits", "EndingInventoryUnits", "InventoryChangeUnits",
    "BeginningInventoryRetailValue", "EndingInventoryRetailValue", "UnsoldQuantity",
    "InventoryAtRisk", "PurchaseLineCount", "InvoiceCount", "InvoiceValue", "LeadDaySum",
    "LeadDayCount", "FreightCost",
)


def _key_match(left: DataFrame, right: DataFrame) -> Column:
    return (
        left.VendorNumber.eqNullSafe(right.VendorNumber)
        & left.Brand.eqNullSafe(right.Brand)
        & (left.Classification == right.Classification)
    )


def join_purchases_sales(purchase_summary: DataFrame, sales_summary: DataFrame) -> DataFrame:
    """Outer join of the two summaries on the key; a missing side counts 0.

    Keeps bought-but-unsold and sold-but-not-bought keys. Labels of both
    sides are kept as ``PurchaseVendorName``, ``SalesVendorName``,
    ``PurchaseDescription`` and ``SalesDescription``.
    """
    p = purchase_summary.alias("p")
    s = sales_summary.alias("s")
    j = p.join(s, _key_match(p, s), "full")
    return j.select(
        F.coalesce(F.col("p.VendorNumber"), F.col("s.VendorNumber")).alias("VendorNumber"),
        F.coalesce(F.col("p.Brand"), F.col("s.Brand")).alias("Brand"),
        F.coalesce(F.col("p.Classification"), F.col("s.Classification")).alias("Classification"),
        F.col("p.VendorName").alias("PurchaseVendorName"),
        F.col("s.VendorName").alias("SalesVendorName"),
        F.col("p.Description").alias("PurchaseDescription"),
        F.col("s.Description").alias("SalesDescription"),
        F.coalesce(F.col("p.PurchaseQuantity"), _zero()).alias("PurchaseQuantity"),
        F.coalesce(F.col("p.PurchaseCost"), _zero()).alias("PurchaseCost"),
        F.coalesce(F.col("p.PurchaseLineCount"), F.lit(0).cast("bigint")).alias("PurchaseLineCount"),
        F.coalesce(F.col("p.LeadDaySum"), F.lit(0).cast("bigint")).alias("LeadDaySum"),
        F.coalesce(F.col("p.LeadDayCount"), F.lit(0).cast("bigint")).alias("LeadDayCount"),
        F.coalesce(F.col("s.SalesQuantity"), _zero()).alias("SalesQuantity"),
        F.coalesce(F.col("s.Revenue"), _zero()).alias("Revenue"),
        F.coalesce(F.col("s.ExciseTax"), _zero()).alias("ExciseTax"),
    )


def with_profitability(rows: DataFrame) -> DataFrame:
    """Gross profit, margin, unit values, turnover and sales-to-purchase ratio.

    GrossProfit is revenue minus all purchase cost (not cost of goods sold).
    Every ratio is 0 when its denominator is not positive, so a sales-only
    key has margin 100 and turnover 0.
    """
    gross = money(F.col("Revenue") - F.col("PurchaseCost"))
    return rows.select(
        "*",
        gross.alias("GrossProfit"),
        (guarded_ratio(gross, F.col("Revenue")) * 100).alias("GrossMarginPct"),
        guarded_ratio(F.col("PurchaseCost"), F.col("PurchaseQuantity")).alias("AvgUnitCost"),
        guarded_ratio(F.col("Revenue"), F.col("SalesQuantity")).alias("AvgUnitRevenue"),
        guarded_ratio(F.col("SalesQuantity"), F.col("PurchaseQuantity")).alias("StockTurnover"),
        guarded_ratio(F.col("Revenue"), F.col("PurchaseCost")).alias("SalesToPurchaseRatio"),
        guarded_ratio(F.col("LeadDaySum"), F.col("LeadDayCount")).alias("AvgLeadDays"),
    )


def brand_profitability(purchase_summary: DataFrame, sales_summary: DataFrame) -> DataFrame:
    """One row per key bought or sold, with gross profit and unit metrics."""
    return with_profitability(join_purchases_sales(purchase_summary, sales_summary))


def with_freight_allocation(rows: DataFrame, vendor_freight: DataFrame) -> DataFrame:
    """Spread each vendor's invoiced freight over its rows by purchase cost.

    AllocatedFreight = FreightCost x PurchaseCost / T, with T the vendor's
    total purchase cost over its rows; 0 when T <= 0 or the vendor is null,
    so freight of a vendor without purchase spend is dropped. AdjustedProfit
    deducts it from gross profit (excise tax is not deducted).

    ``rows`` is read twice (for T and for the allocation), so callers pass a
    written table rather than a plan that would rescan the raw inputs.
    """
    spend = rows.where(F.col("VendorNumber").isNotNull()).groupBy("VendorNumber").agg(
        F.sum("PurchaseCost").alias("VendorPurchaseCost")
    )
    r = rows.alias("r")
    f = vendor_freight.alias("f")
    sp = spend.alias("sp")
    joined = (
        r.join(f, F.col("r.VendorNumber").eqNullSafe(F.col("f.VendorNumber")), "left")
        .join(sp, F.col("r.VendorNumber") == F.col("sp.VendorNumber"), "left")
        .select(
            "r.*",
            F.coalesce(F.col("f.FreightCost"), _zero()).alias("FreightCost"),
            F.coalesce(F.col("f.InvoiceValue"), _zero()).alias("InvoiceValue"),
            F.coalesce(F.col("f.InvoiceCount"), F.lit(0).cast("bigint")).alias("InvoiceCount"),
            F.col("f.VendorName").alias("InvoiceVendorName"),
            F.coalesce(F.col("sp.VendorPurchaseCost"), _zero()).alias("VendorPurchaseCost"),
        )
    )
    allocated = F.when(
        F.col("VendorNumber").isNotNull() & (F.col("VendorPurchaseCost") > 0),
        as_double(F.col("FreightCost")) * as_double(F.col("PurchaseCost")) / as_double(F.col("VendorPurchaseCost")),
    ).otherwise(F.lit(0.0))
    adjusted = as_double(F.col("Revenue") - F.col("PurchaseCost")) - allocated
    return joined.select(
        "*",
        allocated.alias("AllocatedFreight"),
        adjusted.alias("AdjustedProfit"),
        (guarded_ratio(adjusted, F.col("Revenue")) * 100).alias("AdjustedMarginPct"),
    )


def freight_allocation_by_quantity(rows: DataFrame) -> DataFrame:
    """Compare freight spread by purchased units with freight spread by purchase cost.

    ``rows`` comes from :func:`with_freight_allocation`. A key's share is its
    part of the vendor's purchased units; it is 0 without a vendor or when
    those units are not positive in total. ProfitShift is what the key gains
    when units decide.
    """
    units = rows.where(F.col("VendorNumber").isNotNull()).groupBy("VendorNumber").agg(
        F.sum("PurchaseQuantity").alias("VendorUnits")
    )
    r, u = rows.alias("r"), units.alias("u")
    joined = r.join(u, F.col("r.VendorNumber") == F.col("u.VendorNumber"), "left").select("r.*", "u.VendorUnits")
    by_units = F.when(
        F.col("VendorUnits") > 0,
        as_double(F.col("FreightCost")) * as_double(F.col("PurchaseQuantity")) / as_double(F.col("VendorUnits")),
    ).otherwise(F.lit(0.0))
    profit = as_double(F.col("Revenue") - F.col("PurchaseCost")) - by_units
    return joined.select(
        *KEY,
        "PurchaseQuantity",
        by_units.alias("FreightByUnits"),
        F.col("AdjustedProfit").alias("AdjustedProfitByCost"),
        profit.alias("AdjustedProfitByUnits"),
        F.round(profit - F.col("AdjustedProfit"), 4).alias("ProfitShift"),
    )


def with_price_reference(rows: DataFrame, price_reference: DataFrame) -> DataFrame:
    """Attach reference prices by key; keys without a price entry get 0s.

    Price-only keys are not added. The price list's description is kept as
    ``PriceDescription``: it is the spelling used to match store stock.
    """
    r = rows.alias("r")
    p = price_reference.alias("pr")
    j = r.join(p, _key_match(r, p), "left")
    return j.select(
        "r.*",
        F.col("pr.VendorName").alias("PriceVendorName"),
        F.col("pr.Description").alias("PriceDescription"),
        F.coalesce(F.col("pr.ReferenceRetailPrice"), F.lit(0.0)).alias("ReferenceRetailPrice"),
        F.coalesce(F.col("pr.ReferencePurchasePrice"), F.lit(0.0)).alias("ReferencePurchasePrice"),
        F.coalesce(F.col("pr.VolumeML"), F.lit(0.0)).alias("VolumeML"),
    )


def with_stock_exposure(rows: DataFrame, stock: DataFrame) -> DataFrame:
    """Attach store stock and value unsold units as inventory at risk.

    Stock matches on Brand and the price list's description, so a key with
    no price entry, or whose price spelling differs from the stock spelling,
    gets no stock; a brand under two vendors or classes gets its full stock
    on each row. UnsoldQuantity is the closing stock when positive, else the
    units bought but not sold (never below 0). Units are valued at the
    average unit cost, or at the reference purchase price when nothing was
    bought.
    """
    r = rows.alias("r")
    st = stock.alias("st")
    j = r.join(
        st,
        (F.col("r.Brand") == F.col("st.Brand")) & (F.col("r.PriceDescription") == F.col("st.Description")),
        "left",
    ).select(
        "r.*",
        F.coalesce(F.col("st.BeginningInventoryUnits"), _zero()).alias("BeginningInventoryUnits"),
        F.coalesce(F.col("st.BeginningInventoryRetailValue"), _zero()).alias("BeginningInventoryRetailValue"),
        F.coalesce(F.col("st.EndingInventoryUnits"), _zero()).alias("EndingInventoryUnits"),
        F.coalesce(F.col("st.EndingInventoryRetailValue"), _zero()).alias("EndingInventoryRetailValue"),
    )
    unsold = money(
        F.when(F.col("EndingInventoryUnits") > 0, F.col("EndingInventoryUnits")).otherwise(
            clip_at_zero(F.col("PurchaseQuantity") - F.col("SalesQuantity"))
        )
    )
    price = F.when(F.col("AvgUnitCost") > 0, F.col("AvgUnitCost")).otherwise(F.col("ReferencePurchasePrice"))
    return j.select(
        "*",
        money(F.col("EndingInventoryUnits") - F.col("BeginningInventoryUnits")).alias("InventoryChangeUnits"),
        unsold.alias("UnsoldQuantity"),
        (as_double(unsold) * price).alias("InventoryAtRisk"),
        guarded_ratio(F.col("SalesQuantity"), F.col("BeginningInventoryUnits") + F.col("PurchaseQuantity")).alias(
            "SellThroughRate"
        ),
    )


def brand_rows(
    purchase_summary: DataFrame,
    sales_summary: DataFrame,
    price_reference: DataFrame,
    vendor_freight: DataFrame,
    stock: DataFrame,
) -> DataFrame:
    """Every brand-grain column, with the side labels kept for precedence."""
    rows = with_price_reference(brand_profitability(purchase_summary, sales_summary), price_reference)
    rows = with_freight_allocation(rows, vendor_freight)
    return with_stock_exposure(rows, stock)


def vendor_brand_performance(rows: DataFrame) -> DataFrame:
    """The published vendor-brand-class table, in its column order.

    The name comes from purchases, else sales, the price list, then the
    invoices; the description from purchases, else sales, then the price
    list.
    """
    name = F.coalesce(
        "PurchaseVendorName", "SalesVendorName", "PriceVendorName", "InvoiceVendorName", F.lit(UNKNOWN_LABEL)
    )
    desc = F.coalesce("PurchaseDescription", "SalesDescription", "PriceDescription", F.lit(UNKNOWN_LABEL))
    labelled = rows.drop("VendorName", "Description").select("*", name.alias("VendorName"), desc.alias("Description"))
    return labelled.select(*BRAND_TABLE_COLUMNS)


def published_brand_order(df: DataFrame) -> DataFrame:
    """Sort for publication: AdjustedProfit, Revenue descending, then the key."""
    return df.orderBy(
        F.desc_nulls_last("AdjustedProfit"),
        F.desc_nulls_last("Revenue"),
        F.asc_nulls_last("VendorNumber"),
        F.asc_nulls_last("Brand"),
        F.asc_nulls_last("Classification"),
    )


__all__ = [
    "BRAND_TABLE_COLUMNS",
    "KEY",
    "brand_profitability",
    "brand_rows",
    "freight_allocation_by_quantity",
    "join_purchases_sales",
    "published_brand_order",
    "vendor_brand_performance",
    "with_freight_allocation",
    "with_price_reference",
    "with_profitability",
    "with_stock_exposure",
]
