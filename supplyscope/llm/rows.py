"""Helpers shared by the corpus operators: document keys, ASCII case folding and batch slicing.

A document row is identified by its id together with a hash of its text.
Ids may be null or repeated: rows equal in both are copies of one row and
get the same result, rows that share only the id stay apart.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Word separators of plain text: space and the control characters tab to carriage return.
BLANKS = " \t\n\x0b\x0c\r"

#: Text handled at once inside a task, in bytes; longer documents form a slice of their own.
SLICE_BYTES = 1 << 20

#: The same where every byte or word is hashed, which takes dozens of times the room of the text.
HASHED_BYTES = 1 << 18

#: Size at which Spark closes a batch for a Python worker. Both sides hold whole batches, and keep the room for later ones.
BATCH_BYTES = 4 << 20
BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept.

    ``lower`` is right for pure ASCII and much faster than ``translate``,
    so only strings holding other characters take the second way.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )


def keyed(docs: DataFrame, carry: bool = False) -> DataFrame:
    """Only the id, the text (null as empty) and the text's hash, so that other columns can't clash.

    ``carry`` keeps all other input columns in the struct ``row``.
    """
    body = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    rest = [F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row")] if carry else []
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), body, *rest).withColumn("text_hash", F.xxhash64("text"))


def restored(rows: DataFrame, columns: list[str], text: str = "text") -> DataFrame:
    """The columns that ``keyed`` carried, in their order, with the text taken from column ``text``."""
    return rows.select(*(F.col(text).alias("text") if c == "text" else F.col(f"row.`{c}`") for c in columns))


def attach(rows: DataFrame, found: DataFrame, how: str = "left") -> DataFrame:
    """``rows`` joined with what was found per document; null ids match each other.

    ``found`` has at most one row per document key, so no input row is lost or doubled.
    """
    found = found.withColumnsRenamed({"doc_id": "_found_id", "text_hash": "_found_hash"})
    same = F.col("doc_id").eqNullSafe(F.col("_found_id")) & (F.col("text_hash") == F.col("_found_hash"))
    return rows.join(found, same, how).drop("_found_id", "_found_hash")


def share_package(spark: SparkSession) -> None:
    """Let Python workers on this machine import the package from where the job runs, and send them small batches.

    Executors elsewhere get the package with ``--py-files``. A batch size that
    the session has been given stays.
    """
    if spark.conf.get(BATCH_BYTES_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_KEY, str(BATCH_BYTES))
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    spark.sparkContext.environment.setdefault("PYTHONPATH", root)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``most`` bytes of text, in order."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // most
        cuts = np.flatnonzero(np.diff(part)) + 1
        for start, stop in zip([0, *cuts], [*cuts, batch.num_rows]):
            if stop > start:
                yield batch.slice(start, stop - start)


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in one array, and where each text starts (with the end last)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    flat = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data is not None and ends[-1] else np.empty(0, np.uint8)
    return flat, ends - ends[0]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of ``[start, start + length)`` for each pair, one range after another."""
    total = int(lengths.sum())
    shift = np.repeat(starts - np.concatenate(([0], np.cumsum(lengths)[:-1])), lengths) if total else 0
    return np.arange(total, dtype=np.int64) + shift
