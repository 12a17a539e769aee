"""Incremental purchase summary: merge batches of purchase lines into a stored summary.

The store is a Parquet dataset partitioned by batch id. Merging a batch
writes that batch's per-key partial summary into its own partition, with
dynamic partition overwrite, so applying a batch twice (for instance after
a stop) replaces its partition and changes nothing. Reading the store sums
the partials per key: a key first seen in a later batch appears, a key seen
before has its sums and counts added. The result equals summarising all
lines at once, because every measure is a sum or a count.

``compact_store`` folds all partitions into one when the batch count grows.
It keeps the ids of the batches inside, so a batch that arrives again after
compaction is known and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.functions.metrics import money
from supplyscope.operators.summaries import KEY, purchase_summary

MEASURES: tuple[str, ...] = ("PurchaseQuantity", "PurchaseCost", "PurchaseLineCount", "LeadDaySum", "LeadDayCount")
BATCH_COLUMN = "batch"
COMPACTED = "compacted"
# Ids of compacted batches, beside the data; readers skip names with a leading underscore.
COMPACTED_BATCHES = "_compacted_batches"


def merge_purchase_batch(lines: DataFrame, store_path: str, batch_id: str) -> None:
    """Upsert one batch of raw purchase lines into the stored summary.

    An empty batch changes no key and leaves no partition behind. A batch that
    a compacted store already holds is skipped.
    """
    if str(batch_id) in _compacted_batches(lines.sparkSession, store_path):
        return
    partial = purchase_summary(lines).select(*KEY, *MEASURES).withColumn(BATCH_COLUMN, F.lit(str(batch_id)))
    (
        partial.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(store_path)
    )


def _compacted_batches(spark: SparkSession, store_path: str) -> set[str]:
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{store_path}/{COMPACTED_BATCHES}")
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return set()
    return {r[0] for r in spark.read.text(f"{folder}/*.txt").collect()}


def read_purchase_store(spark: SparkSession, store_path: str) -> DataFrame:
    """The stored summary: one row per key with its merged sums and counts."""
    parts = spark.read.parquet(store_path)
    return parts.groupBy(*KEY).agg(
        money(F.sum("PurchaseQuantity")).alias("PurchaseQuantity"),
        money(F.sum("PurchaseCost")).alias("PurchaseCost"),
        F.sum("PurchaseLineCount").cast("bigint").alias("PurchaseLineCount"),
        F.sum("LeadDaySum").cast("bigint").alias("LeadDaySum"),
        F.sum("LeadDayCount").cast("bigint").alias("LeadDayCount"),
    )


def applied_batches(spark: SparkSession, store_path: str) -> list[str]:
    """Batch ids already merged into the store, compacted ones included."""
    compacted = _compacted_batches(spark, store_path)
    rows = spark.read.parquet(store_path).select(F.col(BATCH_COLUMN).cast("string")).distinct().collect()
    return sorted({r[0] for r in rows if not compacted or r[0] != COMPACTED} | compacted)


def compact_store(spark: SparkSession, store_path: str, compacted_path: str) -> None:
    """Write the merged summary, one row per key, as a single partition of a new store."""
    merged = read_purchase_store(spark, store_path).withColumn(BATCH_COLUMN, F.lit(COMPACTED))
    ids = applied_batches(spark, store_path)
    merged.write.partitionBy(BATCH_COLUMN).parquet(compacted_path)
    listed = spark.createDataFrame([(i,) for i in ids], "value string").coalesce(1)
    listed.write.text(f"{compacted_path}/{COMPACTED_BATCHES}")
