"""Publishing: the full refresh, reloading published CSV files, and ad-hoc SQL.

The full refresh reads the six raw inputs, builds the six vendor analytics
tables and writes each one twice: as a CSV folder with a header and as a
catalog table backed by Parquet. Both writes replace earlier output, so a
rerun after a stop leaves complete, identical tables.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.operators import brand as B
from supplyscope.operators import rollups as R
from supplyscope.operators import vendor as V
from supplyscope.operators import watchlist as W
from supplyscope.plans.analytics import VendorTables, build_vendor_tables
from supplyscope.session import work_folder
from supplyscope.sources.inputs import INPUT_TABLES, first_available_input

PUBLISHED_TABLES: tuple[str, ...] = (
    "vendor_brand_performance",
    "vendor_performance_summary",
    "vendor_category_performance",
    "category_performance_summary",
    "vendor_watchlist",
    "vendor_tier_summary",
)

# Rows of one CSV file. A file whose fields may hold line breaks is read by one
# task, so large tables are written as several files.
ROWS_PER_CSV_FILE = 250_000


def write_csv(df: DataFrame, path: str, **options: object) -> None:
    """Write ``df`` as a folder of CSV files with header, none too large for one task; replaces earlier output."""
    options = {"header": True, "escape": '"', "maxRecordsPerFile": ROWS_PER_CSV_FILE, **options}
    df.write.mode("overwrite").options(**options).csv(path)


def vendor_analytics_tables(inputs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The six published tables, each in its publication order."""
    return published_tables(build_vendor_tables(dict(inputs)))


def published_tables(vt: VendorTables) -> dict[str, DataFrame]:
    """The six published tables of vendor tables that are built already."""
    thresholds = W.inventory_risk_thresholds(vt.rollup)
    watch = W.vendor_watchlist(vt.summary, thresholds)
    return {
        "vendor_brand_performance": B.published_brand_order(B.vendor_brand_performance(vt.rows)),
        "vendor_performance_summary": V.published_summary_order(vt.summary),
        "vendor_category_performance": R.vendor_category_performance(vt.rows).orderBy(
            F.desc_nulls_last("AdjustedProfit"), F.desc_nulls_last("Revenue"),
            F.asc_nulls_last("VendorNumber"), F.asc_nulls_last("Classification"),
        ),
        "category_performance_summary": R.category_performance_summary(vt.rows).orderBy(
            F.desc_nulls_last("AdjustedProfit"), F.asc_nulls_last("Classification")
        ),
        "vendor_watchlist": watch.select(*V.SUMMARY_COLUMNS, "RiskScore", "WatchlistReason"),
        "vendor_tier_summary": R.vendor_tier_summary(vt.rollup, vt.scorecard),
    }


def _qualified(name: str, database: str | None) -> str:
    return f"{database}.{name}" if database else name


def publish_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    out_dir: str,
    database: str | None = None,
) -> DataFrame:
    """Write every table as CSV and as a Parquet catalog table; report row counts.

    Catalog data goes to ``<out_dir>/tables/<name>`` and CSV, written from it
    in the same row order, to ``<out_dir>/csv/<name>``; both replace what was
    there. Each table is computed once. The returned
    counts are read back from the written files (by path, so a temporary
    view of the same name cannot stand in for the table).
    """
    out_dir = out_dir.rstrip("/")
    counts = []
    for name, df in tables.items():
        df.write.mode("overwrite").format("parquet").option("path", f"{out_dir}/tables/{name}").saveAsTable(
            _qualified(name, database)
        )
        spark.catalog.refreshTable(_qualified(name, database))
        written = spark.read.parquet(f"{out_dir}/tables/{name}")
        in_order = written.orderBy("_metadata.file_name", "_metadata.row_index")
        write_csv(in_order, f"{out_dir}/csv/{name}")
        counts.append(
            written.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
            .select(F.lit(name).alias("table_name"), "row_count")
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def refresh_vendor_tables(
    spark: SparkSession, inputs: Mapping[str, DataFrame], out_dir: str, database: str | None = None
) -> DataFrame:
    """Full refresh: build and publish the six tables; one (table_name, row_count) row each."""
    return publish_tables(spark, vendor_analytics_tables(inputs), out_dir, database)


def read_published(spark: SparkSession, name: str, out_dir: str | None = None, database: str | None = None) -> DataFrame:
    """A published table for reporting: the catalog table, or its Parquet data under ``out_dir``."""
    if out_dir is None:
        return spark.table(_qualified(name, database))
    return spark.read.parquet(f"{out_dir.rstrip('/')}/tables/{name}")


def table_name_for(file_name: str) -> str:
    """Catalog name for a CSV file: stem, lower-cased, spaces as ``_``."""
    stem = re.sub(r"\.csv$", "", file_name, flags=re.IGNORECASE)
    return stem.lower().replace(" ", "_")


def csv_sources(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    """Names and paths of the CSV tables in ``folder``, sorted by path.

    A table is a file ending in ``.csv`` or a folder of such part files, as
    Spark writes them. Only names with a leading dot are hidden.
    """
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())

    def is_csv(status) -> bool:
        name = status.getPath().getName()
        return status.isFile() and name.lower().endswith(".csv") and not name.startswith(".")

    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        parts = status.isDirectory() and not name.startswith((".", "_")) and any(map(is_csv, fs.listStatus(status.getPath())))
        if is_csv(status) or parts:
            found.append((name, status.getPath().toString()))
    return sorted(found, key=lambda x: x[1])


def _readable(spark: SparkSession, name: str, path: str) -> str:
    """``path``, or a copy under another name where Spark's readers would skip the file."""
    if not name.startswith("_"):
        return path
    hadoop = spark._jvm.org.apache.hadoop.fs
    conf = spark._jsc.hadoopConfiguration()
    source, copy = hadoop.Path(path), hadoop.Path(f"{work_folder(spark, 'csv_copies')}/{name.lstrip('_')}")
    hadoop.FileUtil.copy(source.getFileSystem(conf), source, copy.getFileSystem(conf), copy, False, conf)
    return copy.toString()


def load_csv_folder(
    spark: SparkSession, folder: str, table_root: str, database: str | None = None, line_breaks_in_fields: bool = True
) -> DataFrame:
    """Load every published CSV table of ``folder`` into a catalog table named after it.

    Types are inferred from the data; an existing table of the same name is
    replaced. Quoted fields may hold line breaks, so each file is read by one
    task; without ``line_breaks_in_fields`` large files are read in parts.
    Returns one row per table with its data rows and header fields.
    """
    table_root = table_root.rstrip("/")
    results = []
    for file_name, path in csv_sources(spark, folder):
        name = table_name_for(file_name)
        df = (
            spark.read.option("header", True)
            .option("inferSchema", True)
            .option("escape", '"')
            .option("multiLine", line_breaks_in_fields)
            .csv(_readable(spark, file_name, path))
        )
        df.write.mode("overwrite").format("parquet").option("path", f"{table_root}/{name}").saveAsTable(
            _qualified(name, database)
        )
        spark.catalog.refreshTable(_qualified(name, database))
        results.append(
            spark.read.parquet(f"{table_root}/{name}")
            .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
            .select(F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).cast("bigint").alias("column_count"))
        )
    if not results:
        return spark.createDataFrame([], "table_name string, row_count bigint, column_count bigint")
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def published_session(spark: SparkSession, out_dir: str) -> SparkSession:
    """A session of its own in which the tables published in ``out_dir`` are views of the same names."""
    session = spark.newSession()
    for name in PUBLISHED_TABLES:
        read_published(session, name, out_dir).createOrReplaceTempView(name)
    return session


# An example analyst question over several published tables: per tier, how
# many vendors, how much revenue and profit, and how many are on the
# watchlist.
TIER_WATCHLIST_SQL = """
SELECT s.PerformanceTier,
       COUNT(*) AS vendors,
       SUM(s.Revenue) AS revenue,
       SUM(s.AdjustedProfit) AS adjusted_profit,
       SUM(CASE WHEN w.RiskScore IS NOT NULL THEN 1 ELSE 0 END) AS on_watchlist
FROM vendor_performance_summary s
LEFT JOIN vendor_watchlist w ON s.VendorNumber <=> w.VendorNumber
GROUP BY s.PerformanceTier
ORDER BY revenue DESC
"""


def run_sql(spark: SparkSession, out_dir: str, sql: str) -> DataFrame:
    """Run free-form Spark SQL over the tables published in ``out_dir``; nothing is rebuilt."""
    return published_session(spark, out_dir).sql(sql)


def control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table its row count and the sums of Revenue, AdjustedProfit and InventoryAtRisk.

    Apart from the watchlist, which holds some vendors only, the sums agree
    between all published tables unless rows were lost or doubled on the way.
    """
    counts = []
    for name, df in tables.items():
        sums = [F.sum(F.col(c).cast("decimal(30,10)")).cast("double").alias(c) for c in ("Revenue", "AdjustedProfit", "InventoryAtRisk")]
        counts.append(df.agg(F.count("*").alias("row_count"), *sums).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, counts)


def raw_csv_to_sql_tables(
    spark: SparkSession, raw_dirs: Iterable[str], out_dir: str, database: str | None = None
) -> DataFrame:
    """From raw CSV files to published CSV tables loaded as SQL tables; their control totals.

    The six inputs are found in ``raw_dirs`` by name, samples where a full file
    is missing. The six vendor tables are written as CSV with a header under
    ``<out_dir>/csv`` and loaded from there into catalog tables of the same
    names. Both replace earlier output. Line breaks, quotes and commas inside
    fields survive both ways.
    """
    raw_dirs, out_dir = list(raw_dirs), out_dir.rstrip("/")
    inputs = {t: first_available_input(spark, t, raw_dirs, "csv", keep_order=(t == "purchase_prices")) for t in INPUT_TABLES}
    tables = vendor_analytics_tables(inputs)
    for name, df in tables.items():
        write_csv(df, f"{out_dir}/csv/{name}")
    load_csv_folder(spark, f"{out_dir}/csv", f"{out_dir}/loaded", database)
    return control_totals({name: spark.read.parquet(f"{out_dir}/loaded/{name}") for name in tables})
