"""Removal of lines that repeat across documents.

Lines are exploded with their position and a 128-bit hash of their key (the
line without surrounding blanks, A-Z lower-cased). Per hash the smallest and
largest document id tell whether several documents hold it; this combines
inside each map task, so a line found everywhere sends one row per task.
Only positions of dropped lines travel back to the texts.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from supplyscope.llm.rows import BLANKS, ascii_lower, attach, keyed

#: Shorter keys (in code points) never count as repeated.
MIN_KEY_CHARS = 10

#: Null ids come after all others.
_LAST = (1 << 63) - 1


@F.pandas_udf(StringType())
def _without_lines(text: pd.Series, dropped: pd.Series) -> pd.Series:
    def keep(body, positions):
        if positions is None:
            return None
        gone = set(positions)
        return "\n".join(line for i, line in enumerate(body.split("\n")) if i not in gone)

    return pd.Series([keep(b, p) for b, p in zip(text, dropped)], dtype=object)


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_KEY_CHARS, carry: bool = False) -> DataFrame:
    """One row per input row: doc_id, text, n_lines, n_dropped and kept_text.

    A key of at least ``min_chars`` code points found in two or more documents
    stays only in the document with the smallest id; every line with that key
    goes elsewhere. A null or empty text is one empty line. Rows that share an
    id are one document. Null ids count as one document that comes last. Other
    columns of ``docs`` are ignored, or kept in the struct ``row`` with
    ``carry``; an empty table gives no rows.
    """
    rows = keyed(docs, carry)
    order: Column = F.coalesce("doc_id", F.lit(_LAST))
    lines = rows.select("doc_id", "text_hash", order.alias("owner"), F.posexplode(F.split("text", "\n", -1)).alias("position", "line"))
    key = ascii_lower(F.btrim("line", F.lit(BLANKS)))
    lines = (
        lines.withColumn("key", key)
        .where(F.char_length("key") >= min_chars)
        .select("doc_id", "text_hash", "owner", "position", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    )
    repeated = (
        lines.groupBy("h1", "h2")
        .agg(F.min("owner").alias("first_owner"), F.max("owner").alias("last_owner"))
        .where("first_owner < last_owner")
        .select("h1", "h2", "first_owner")
    )
    dropped = (
        lines.join(repeated, ["h1", "h2"])
        .where("owner > first_owner")
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("position").alias("dropped"))
    )
    joined = attach(rows, dropped)
    touched = F.when(F.col("dropped").isNotNull(), F.col("text"))
    return joined.select(
        "doc_id",
        "text",
        *(["row"] if carry else []),
        F.size(F.split("text", "\n", -1)).cast("long").alias("n_lines"),
        F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"),
        F.coalesce(_without_lines(touched, "dropped"), "text").alias("kept_text"),
    )
