"""Data quality checks on the raw inputs.

Each check is one scan of its input reduced by aggregation: per-column
counts for the validation report, a grouping on a digest of every column for
exact repeats, and a two-level grouping on vendor and raw name for name
conflicts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyscope.functions.cleaning import DATE_PATTERN, SPACE_CLASS, clean_label, is_measure
from supplyscope.sources.inputs import INPUT_COLUMNS, require_columns

# Raw text columns that must parse as decimal numbers.
MEASURE_COLUMNS: frozenset[str] = frozenset({
    "Quantity", "Dollars", "PurchasePrice", "SalesQuantity", "SalesDollars", "SalesPrice", "ExciseTax",
    "Price", "Volume", "Freight", "onHand",
})
# Raw text columns that must parse as dates.
DATE_COLUMNS: frozenset[str] = frozenset({"PODate", "ReceivingDate", "InvoiceDate"})

# Rows that one task compares at once when it looks for repeats.
ROWS_PER_TASK = 1_000_000

BLANK_PATTERN = f"^{SPACE_CLASS}*$"


def _blank(c: Column, is_text: bool) -> Column:
    return c.isNull() | c.rlike(BLANK_PATTERN) if is_text else c.isNull()


def unparseable(name: str, c: Column, is_text: bool) -> Column:
    """Whether a value of the column ``name`` is not blank and yet no number or date, as the column asks."""
    if not is_text:
        return F.lit(False)
    present = c.isNotNull() & ~c.rlike(BLANK_PATTERN)
    if name in MEASURE_COLUMNS:
        return present & ~is_measure(c)
    if name in DATE_COLUMNS:
        return present & ~(c.rlike(DATE_PATTERN) & c.try_cast("timestamp_ntz").isNotNull())
    return F.lit(False)


def column_quality(df: DataFrame, table: str) -> DataFrame:
    """Per column of ``df``: rows, null-or-blank values and unparseable values.

    One aggregation pass over the table; the wide result row is stacked into
    one row per column.
    """
    require_columns(df, table)
    types = dict(df.dtypes)
    cols = [c for c in df.columns if not c.startswith("_")]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, name in enumerate(cols):
        c = F.col(name)
        text = types[name] == "string"
        aggs.append(F.count_if(_blank(c, text)).alias(f"_b{i}"))
        aggs.append(F.count_if(unparseable(name, c, text)).alias(f"_u{i}"))
    wide = df.agg(*aggs)
    stacked = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(f"_b{i}").alias("null_or_blank"),
                F.col(f"_u{i}").alias("unparseable"),
            )
            for i, name in enumerate(cols)
        ]
    )
    return wide.select(F.col("_rows"), F.explode(stacked).alias("c")).select(
        F.lit(table).alias("table_name"),
        F.col("c.column_name").alias("column_name"),
        F.col("_rows").cast("bigint").alias("rows"),
        F.col("c.null_or_blank").cast("bigint").alias("null_or_blank"),
        F.col("c.unparseable").cast("bigint").alias("unparseable"),
    )


def raw_input_quality_report(inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Validation report over every column of the six inputs.

    Every input is checked for its required columns before any report row
    is produced.
    """
    for table in INPUT_COLUMNS:
        require_columns(inputs[table], table)
    parts = [column_quality(inputs[t], t) for t in INPUT_COLUMNS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _row_digest(df: DataFrame, columns: list[str]) -> Column:
    """SHA-256 of all values of a row, each with its length, so that only equal rows agree; nulls are equal."""
    values = []
    for name, kind in df.select(*columns).dtypes:
        c = F.col(name)
        if kind in ("float", "double"):
            c = c + F.lit(0).cast(kind)  # -0.0 equals 0.0
        text = F.to_json(F.array(c)) if kind.startswith(("array", "struct", "map")) else c.cast("string")
        values.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.unhex(F.sha2(F.concat(*values), 256))


def repeated_rows(df: DataFrame, table: str) -> DataFrame:
    """Rows, distinct rows and exact repeats of one table (nulls compare equal).

    Rows are compared by a digest of all their values and dealt out over as
    many tasks as their number asks for, so no task holds whole rows or more
    of them as the table grows.
    """
    cols = [c for c in df.columns if not c.startswith("_")]
    tasks = df.count() // ROWS_PER_TASK + 1
    digests = df.select(_row_digest(df, cols).alias("_row")).repartition(tasks, "_row")
    groups = digests.groupBy("_row").agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    ).select(
        F.lit(table).alias("table_name"),
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated"),
    )


def repeated_row_report(inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Exact repeated rows in each raw input."""
    parts = [repeated_rows(inputs[t], t) for t in INPUT_COLUMNS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def vendor_name_conflicts(
    purchases: DataFrame, sales: DataFrame, prices: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Vendors whose cleaned names disagree across rows and tables.

    Rows of the four tables are first counted per (vendor, raw name), so
    names are cleaned once per spelling; a vendor is reported when more than
    one distinct cleaned name remains. Case is kept and ``Unknown`` counts as
    a name.
    """
    spellings = (
        purchases.select("VendorNumber", "VendorName")
        .unionByName(sales.select(F.col("VendorNo").alias("VendorNumber"), "VendorName"))
        .unionByName(prices.select("VendorNumber", "VendorName"))
        .unionByName(invoices.select("VendorNumber", "VendorName"))
        .where(F.col("VendorNumber").isNotNull())
        .groupBy("VendorNumber", "VendorName")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    per_vendor = spellings.groupBy("VendorNumber").agg(
        F.count_distinct(clean_label("VendorName")).alias("NameVariants"),
        F.sum("_rows").alias("Rows"),
    )
    return per_vendor.where(F.col("NameVariants") > 1).select(
        "VendorNumber",
        F.col("NameVariants").cast("bigint").alias("NameVariants"),
        F.col("Rows").cast("bigint").alias("Rows"),
    )
