"""Word shingles of texts as sets of hashes, and the documents that share a set."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyscope.llm.hashing import SpanHashes, ascii_lower_bytes, mix, word_spans
from supplyscope.llm.rows import flat_bytes, ranges

_PLACES = mix(np.arange(1000, 1064, dtype=np.uint64))


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of each text's distinct shingles in one array, and where each text starts.

    Words are runs of characters other than blanks, A-Z lower-cased. A text of
    fewer than ``width`` words, but not none, is one shingle.
    """
    data, at = flat_bytes(texts)
    data = ascii_lower_bytes(data)
    starts, stops, bounds = word_spans(data, at)
    words = SpanHashes(data).of(starts, stops)
    n_words = np.diff(bounds)
    counts = np.where(n_words > 0, np.maximum(1, n_words - width + 1), 0)
    first = ranges(bounds[:-1], counts)
    end = np.repeat(bounds[1:], counts)
    shingles = np.zeros(len(first), np.uint64)
    for k in range(width):
        inside = first + k < end
        place = np.minimum(first + k, max(0, len(words) - 1))
        shingles += np.where(inside, mix(words[place] + _PLACES[k]), np.uint64(0))
    shingles = mix(shingles)
    ends = np.cumsum(counts)
    for a, b in zip((ends - counts).tolist(), ends.tolist()):
        shingles[a:b].sort()
    new = np.ones(len(shingles), bool)
    new[1:] = shingles[1:] != shingles[:-1]
    new[(ends - counts)[counts > 0]] = True
    kept = np.concatenate(([0], np.cumsum(new)))
    return shingles[new], np.concatenate(([0], kept[ends]))


def set_nodes(sketches: DataFrame) -> DataFrame:
    """One row per distinct set of ``sketches``: its smallest doc_id, one document that has it, and the other columns."""
    rest = [F.first(c).alias(c) for c in sketches.columns if c not in ("doc_id", "text_hash", "node")]
    return sketches.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("low"), F.min(F.struct("doc_id", "text_hash")).alias("one"), *rest
    )


def texts_of(nodes: DataFrame, rows: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """The nodes, or those in ``wanted``, with the text of one document each; ``rows`` are the keyed documents."""
    nodes = nodes if wanted is None else nodes.join(wanted, "node")
    text = rows.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "text")
    same = F.col("one.doc_id").eqNullSafe(F.col("_id")) & (F.col("one.text_hash") == F.col("_hash"))
    return nodes.join(text, same).drop("_id", "_hash").dropDuplicates(["node"])


def components(sketches: DataFrame, nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """Per document doc_id, text_hash, n_shingles, component_id and root, from the groups of its set.

    The component is named by the smallest doc_id in it. A document without
    shingles is its own, with a null root.
    """
    placed = nodes.select("node", "low").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = placed.groupBy("root").agg(F.min("low").alias("component"))
    owners = placed.join(lowest, "root").select("node", "component", "root")
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component"))
    return sketches.join(owners, "node", "left").select("doc_id", "text_hash", "n_shingles", component.alias("component_id"), "root")
