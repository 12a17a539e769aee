"""The analytics chain from raw inputs to the vendor tables.

``build_vendor_tables`` wires the operators together once. The brand rows
feed four consumers (vendor roll-up, display names, class roll-ups and the
drill-down), so they are computed once and checkpointed to the shared
checkpoint folder: later stages read the checkpoint instead of scanning the
fact tables again, and a lost executor does not send them back to the raw
inputs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyscope.operators import brand as B
from supplyscope.operators import summaries as S
from supplyscope.operators import vendor as V
from supplyscope.session import materialize


@dataclass(frozen=True)
class InputSummaries:
    purchases: DataFrame
    sales: DataFrame
    prices: DataFrame
    freight: DataFrame
    stock: DataFrame


@dataclass(frozen=True)
class VendorTables:
    rows: DataFrame
    rollup: DataFrame
    scorecard: DataFrame
    summary: DataFrame


def summarize_inputs(inputs: dict[str, DataFrame]) -> InputSummaries:
    """The five per-key summaries of the six raw inputs."""
    return InputSummaries(
        purchases=S.purchase_summary(inputs["purchases"]),
        sales=S.sales_summary(inputs["store_sales"]),
        prices=S.price_reference(inputs["purchase_prices"]),
        freight=S.vendor_freight(inputs["vendor_invoices"]),
        stock=S.stock_reconciliation(inputs["begin_inventory"], inputs["end_inventory"]),
    )


def build_brand_rows(inputs: dict[str, DataFrame], checkpoint: bool = True) -> DataFrame:
    """All brand-grain columns for every key bought or sold."""
    return brand_rows_from_summaries(summarize_inputs(inputs), checkpoint)


def brand_rows_from_summaries(s: InputSummaries, checkpoint: bool = True) -> DataFrame:
    """The brand rows of the vendors that the summaries hold."""
    joined = B.with_price_reference(B.brand_profitability(s.purchases, s.sales), s.prices)
    if checkpoint:
        # The freight allocation reads the joined rows twice; writing them
        # once keeps the raw inputs to a single scan each.
        joined = materialize(joined, "brand_join")
    rows = B.with_stock_exposure(B.with_freight_allocation(joined, s.freight), s.stock)
    rows = rows.select(
        "*", F.coalesce("PurchaseVendorName", "SalesVendorName", "PriceVendorName", "InvoiceVendorName").alias("VendorName")
    )
    return materialize(rows, "brand_rows") if checkpoint else rows


def build_vendor_tables(inputs: dict[str, DataFrame], checkpoint: bool = True) -> VendorTables:
    """Brand rows, vendor roll-up, scorecard and the 33-column summary."""
    rows = build_brand_rows(inputs, checkpoint)
    return vendor_tables_from_rows(rows, checkpoint)


SCORECARD_COLUMNS: tuple[str, ...] = (
    "VendorNumber", "ScoreNumerator", "VendorCount", "PerformanceScore", "PerformanceRank", "PerformanceTier",
)


def vendor_tables_from_rows(rows: DataFrame, checkpoint: bool = True) -> VendorTables:
    """Vendor grain tables from brand rows.

    Roll-up, names, shares and scorecard are joined into one vendor table
    that is written once; the roll-up, scorecard and summary are projections
    of it, so the ranks behind the score are computed a single time however
    many reports read them.
    """
    rollup = V.vendor_rollup(rows)
    scorecard = V.vendor_scorecard(rollup)
    full = V.vendor_table(rows, rollup, scorecard)
    if checkpoint:
        full = materialize(full, "vendor_table")
    rollup_cols = [c for c in full.columns if c not in ("VendorName", "RevenueSharePct", "CostSharePct") and c not in SCORECARD_COLUMNS[1:]]
    return VendorTables(
        rows=rows,
        rollup=full.select(*rollup_cols),
        scorecard=full.select(*SCORECARD_COLUMNS),
        summary=full.select(*V.SUMMARY_COLUMNS),
    )
