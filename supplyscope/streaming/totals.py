"""Running totals per key, kept up to date batch by batch.

Each batch adds a part that holds the sums of its own keys only. Reading adds the
parts up, so what a batch writes follows the keys that it changes and not the
size of the table. Parts of one level are merged into one of the next when there
are ``FANOUT`` of them, which keeps their number small however long a stream runs.

A version names the parts that belong together and the last batch inside them. It
is written last: readers see the totals before a batch or after it, never half of
it, and a batch that comes again after a stop changes nothing. A reader must
finish within the next ``KEPT_VERSIONS - 1`` batches; after that, places of merged
parts are written anew and its read fails.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

#: Parts of one level that are merged into one of the next, and the last level, which has one part.
FANOUT, TOP_LEVEL = 8, 3
#: Latest versions whose files stay readable.
KEPT_VERSIONS = 6


def _versions(spark: SparkSession, store_path: str) -> list[dict]:
    """All complete versions that are kept, the latest last."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    pattern = hadoop.Path(f"{store_path}/versions/*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    if not found:
        return []
    # a writer may replace the oldest version while it is read
    rows = spark.read.option("ignoreMissingFiles", "true").text([f.getPath().getParent().toString() for f in found]).collect()
    return sorted((json.loads(r.value) for r in rows), key=lambda v: v["number"])


def _part(store_path: str, place: int) -> str:
    return f"{store_path}/parts/{place}"


def _summed(parts: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """One row per key (null is a key) with the sum of every other column, in its type."""
    types = dict(parts[0].dtypes)
    sums = [F.sum(c).cast(types[c]).alias(c) for c in parts[0].columns if c not in keys]
    return reduce(DataFrame.unionByName, parts).groupBy(*keys).agg(*sums)


def add_batch(totals: DataFrame, store_path: str, keys: Sequence[str], batch_id: int) -> bool:
    """Add ``totals``, one row per key with columns to sum up; False if the store has this batch already.

    Batch ids of a store only grow. One writer may work on a store at a time.
    """
    spark = totals.sparkSession
    kept = _versions(spark, store_path)
    version = kept[-1] if kept else {"number": 0, "batch": -1, "parts": []}
    if batch_id <= version["batch"]:
        return False
    parts, merged, level = version["parts"], [], 0
    while True:
        same = [p for p in parts if p["level"] == level]
        if len(same) < (FANOUT - 1 if level < TOP_LEVEL else 1):
            break
        merged += same
        parts = [p for p in parts if p["level"] != level]
        if level == TOP_LEVEL:
            break
        level += 1
    if merged:
        totals = _summed([totals, *(spark.read.schema(totals.schema).parquet(_part(store_path, p["place"])) for p in merged)], keys)
    used = {p["place"] for v in kept[-KEPT_VERSIONS:] for p in v["parts"]}
    place = min(set(range(len(used) + 1)) - used)
    totals.write.mode("overwrite").parquet(_part(store_path, place))
    number = version["number"] + 1
    following = {"number": number, "batch": batch_id, "parts": [*parts, {"level": level, "place": place}]}
    text = spark.createDataFrame([(json.dumps(following),)], "value string").coalesce(1)
    text.write.mode("overwrite").text(f"{store_path}/versions/{number % KEPT_VERSIONS}")
    return True


def read_totals(spark: SparkSession, store_path: str, keys: Sequence[str]) -> DataFrame | None:
    """The totals after the last complete batch, one row per key; None before the first."""
    kept = _versions(spark, store_path)
    if not kept:
        return None
    return _summed([spark.read.parquet(*(_part(store_path, p["place"]) for p in kept[-1]["parts"]))], keys)


def keep_totals(
    lines: DataFrame, summary_of: Callable[[DataFrame], DataFrame], keys: Sequence[str], store_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Start a stream that adds ``summary_of`` each batch of ``lines`` to the totals in ``store_path``.

    The checkpoint holds what was read and belongs to this store alone: with a
    new checkpoint, start a new store. Without ``available_now`` the query goes
    on waiting for new lines.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        add_batch(summary_of(batch), store_path, keys, batch_id)

    writer = lines.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
