from pyspark.sql import functions as F

from helpers import rows_of
from supplyscope.operators.summaries import purchase_summary
from supplyscope.plans.incremental import applied_batches, compact_store, merge_purchase_batch, read_purchase_store


def test_batches_merge_to_whole_and_replay_is_harmless(spark, small_dir, scratch):
    lines = spark.read.parquet(f"{small_dir}/purchases.parquet")
    first = lines.where(F.col("Store") == 1)
    second = lines.where(F.col("Store") != 1)
    store = f"{scratch}/store"
    merge_purchase_batch(first, store, "1")
    merge_purchase_batch(second, store, "2")
    merge_purchase_batch(second, store, "2")
    whole = purchase_summary(lines).drop("VendorName", "Description")
    assert rows_of(read_purchase_store(spark, store)) == rows_of(whole)
    assert applied_batches(spark, store) == ["1", "2"]


def test_replay_after_compaction_changes_nothing(spark, small_dir, scratch):
    lines = spark.read.parquet(f"{small_dir}/purchases.parquet")
    batches = {name: lines.where(f"pmod(hash(PONumber, Brand), 3) = {i}") for i, name in enumerate(("1", "b", "3"))}
    for name in ("1", "b"):
        merge_purchase_batch(batches[name], f"{scratch}/store", name)
    compact_store(spark, f"{scratch}/store", f"{scratch}/small")
    for name, batch in batches.items():
        merge_purchase_batch(batch, f"{scratch}/small", name)
    compact_store(spark, f"{scratch}/small", f"{scratch}/smaller")
    for name, batch in batches.items():
        merge_purchase_batch(batch, f"{scratch}/smaller", name)
    want = rows_of(purchase_summary(lines).drop("VendorName", "Description"))
    stored = spark.read.parquet(f"{scratch}/smaller")
    assert applied_batches(spark, f"{scratch}/smaller") == ["1", "3", "b"]
    assert rows_of(read_purchase_store(spark, f"{scratch}/smaller")) == want
    assert stored.count() == len(want)
