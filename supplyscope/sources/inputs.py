"""Readers for the six raw procurement inputs.

Each input is read by column name, checked for the columns the analytics
need, and cast to declared types. Measures and dates stay raw text here;
``supplyscope.functions`` parses them where they are used, so a bad value
never rejects a row.

Inputs may be Parquet (one file or folder per table) or CSV with a header.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns each input must provide, with the type they are cast to. Keys are
# 64-bit integers; everything else is raw text except store numbers and the
# sale time, a local timestamp without zone.
INPUT_COLUMNS: dict[str, dict[str, str]] = {
    "purchases": {
        "VendorNumber": "bigint",
        "VendorName": "string",
        "Brand": "bigint",
        "Description": "string",
        "Classification": "string",
        "PONumber": "string",
        "PODate": "string",
        "ReceivingDate": "string",
        "Quantity": "string",
        "Dollars": "string",
    },
    "store_sales": {
        "VendorNo": "bigint",
        "VendorName": "string",
        "Brand": "bigint",
        "Description": "string",
        "Classification": "string",
        "SalesQuantity": "string",
        "SalesDollars": "string",
        "ExciseTax": "string",
    },
    "purchase_prices": {
        "VendorNumber": "bigint",
        "VendorName": "string",
        "Brand": "bigint",
        "Description": "string",
        "Classification": "string",
        "Price": "string",
        "PurchasePrice": "string",
        "Volume": "string",
    },
    "vendor_invoices": {
        "VendorNumber": "bigint",
        "VendorName": "string",
        "PONumber": "string",
        "Dollars": "string",
        "Freight": "string",
    },
    "begin_inventory": {
        "Brand": "bigint",
        "Description": "string",
        "onHand": "string",
        "Price": "string",
    },
    "end_inventory": {
        "Brand": "bigint",
        "Description": "string",
        "onHand": "string",
        "Price": "string",
    },
}

# Optional columns that some jobs use when present.
OPTIONAL_COLUMNS: dict[str, dict[str, str]] = {
    "purchases": {"PurchasePrice": "string", "Store": "int"},
    "store_sales": {"SalesPrice": "string", "Store": "int", "SalesDate": "timestamp_ntz"},
    "purchase_prices": {"Size": "string"},
    "vendor_invoices": {"InvoiceDate": "string", "Quantity": "string", "Approval": "string"},
    "begin_inventory": {"InventoryId": "string", "Store": "int", "City": "string", "Size": "string", "startDate": "string"},
    "end_inventory": {"InventoryId": "string", "Store": "int", "City": "string", "Size": "string", "endDate": "string"},
}

INPUT_TABLES: tuple[str, ...] = tuple(INPUT_COLUMNS)

# Names under which exports of a table are found too.
OTHER_NAMES: dict[str, tuple[str, ...]] = {"store_sales": ("sales",), "vendor_invoices": ("vendor_invoice",)}

# Field values that spreadsheet and dataframe CSV exports write for a missing
# value; they read as null.
CSV_NULL_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


class MissingColumnsError(ValueError):
    """An input lacks columns that the analytics need."""


def require_columns(df: DataFrame, table: str, columns: Iterable[str] | None = None) -> None:
    """Raise :class:`MissingColumnsError` if ``df`` lacks a required column."""
    wanted = list(columns) if columns is not None else list(INPUT_COLUMNS[table])
    present = set(df.columns)
    missing = [c for c in wanted if c not in present]
    if missing:
        raise MissingColumnsError(f"{table}: missing required column(s) {', '.join(missing)}")


def _cast_declared(df: DataFrame, table: str) -> DataFrame:
    """Cast required and present optional columns to their declared types.

    Keys go through a decimal cast so that ``'1.0'`` in a text export reads
    as 1 and junk reads as null instead of failing the job.
    """
    out = []
    spec = dict(INPUT_COLUMNS[table])
    spec.update({k: v for k, v in OPTIONAL_COLUMNS.get(table, {}).items() if k in df.columns})
    types = dict(df.dtypes)
    for name in df.columns:
        target = spec.get(name)
        if target is None or types[name] == target:
            out.append(F.col(name))
        elif target in ("bigint", "int") and types[name] == "string":
            out.append(F.col(name).try_cast("decimal(38,0)").try_cast(target).alias(name))
        elif target in ("timestamp", "timestamp_ntz") and types[name] == "string":
            out.append(F.col(name).try_cast(target).alias(name))
        else:
            out.append(F.col(name).cast(target).alias(name))
    return df.select(*out)


def input_path(data_dir: str, table: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{table}.{fmt}"


ORDER_COLUMN = "_order"


def read_input(
    spark: SparkSession,
    data_dir: str,
    table: str,
    fmt: str = "parquet",
    keep_order: bool = False,
    file_name: str | None = None,
) -> DataFrame:
    """Read one raw input by name, check its columns and cast declared types.

    ``file_name`` is the file's name without its ending, if it isn't the table's.

    With ``keep_order`` the result carries ``_order``, a sortable position of
    each row in table order (file path, then position in the file), taken at
    the scan so it does not depend on how the rows are later partitioned.
    """
    path = input_path(data_dir, file_name or table, fmt)
    if fmt == "parquet":
        df = spark.read.parquet(path)
        if keep_order:
            df = df.withColumn(
                ORDER_COLUMN,
                F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")),
            )
    elif fmt == "csv":
        df = read_text_csv(spark, path, _with_position=keep_order)
        if keep_order:
            df = df.withColumnRenamed("_position", ORDER_COLUMN)
    else:
        raise ValueError(f"unsupported input format: {fmt}")
    require_columns(df, table)
    return _cast_declared(df, table)


def read_inputs(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """All six raw inputs, each checked before any is used."""
    return {t: read_input(spark, data_dir, t, fmt) for t in INPUT_TABLES}


def read_text_csv(
    spark: SparkSession, path: str, multiline: bool = True, _with_position: bool = False
) -> DataFrame:
    """CSV with a header, every field as text, missing-value tokens as null.

    Columns bind by header name, so extra or reordered columns are harmless.
    A doubled quote inside a quoted field reads as one quote, and quoted fields
    may hold line breaks. Each file is then read by one task; for large files
    known to hold none, turn ``multiline`` off to read them in parts.
    """
    df = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    tokens = list(CSV_NULL_TOKENS)
    cols = [F.when(~F.col(c).isin(tokens), F.col(c)).alias(c) for c in df.columns]
    if _with_position:
        # Row position within a file: split start, then row id within the split.
        cols.append(
            F.struct(
                F.col("_metadata.file_path").alias("file"),
                F.col("_metadata.file_block_start").alias("block"),
                F.monotonically_increasing_id().alias("row"),
            ).alias("_position")
        )
    return df.select(*cols)


def first_available_input(
    spark: SparkSession,
    table: str,
    data_dirs: Iterable[str],
    fmt: str = "parquet",
    keep_order: bool = False,
) -> DataFrame:
    """Read ``table`` from the first of ``data_dirs`` that holds it, or else its sample.

    Locations are tried in order (for instance the full extract, then a
    curated copy), each under the table's name and :data:`OTHER_NAMES`. If none
    has the table, a file of such a name with ``_sample`` behind it is looked
    for in the same order, as ``fmt`` and as CSV, and its use is logged as a
    warning. An error names every path tried.
    """
    data_dirs, names = list(data_dirs), (table, *OTHER_NAMES.get(table, ()))
    samples = [f"{name}_sample" for name in names]
    places = [(data_dir, name, fmt) for data_dir in data_dirs for name in names]
    places += [(data_dir, name, kind) for data_dir in data_dirs for name in samples for kind in dict.fromkeys((fmt, "csv"))]
    tried = []
    for data_dir, name, kind in places:
        path = input_path(data_dir, name, kind)
        try:
            found = read_input(spark, data_dir, table, kind, keep_order, name)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            tried.append(path)
            continue
        if name in samples:
            logging.getLogger(__name__).warning("%s: only a sample was found, reading %s", table, path)
        return found
    raise FileNotFoundError(f"{table}: not found in {', '.join(tried) or 'no location'}")
