"""Near-duplicate documents by SetSketch registers, with exact confirmation.

A document is the set of its word shingles. Each sketch register keeps the
smallest of exponentially distributed hashes of the set, on a truncated
logarithmic scale; registers of a union are the larger of the parts'. Documents
that agree in a band of registers meet in a bucket. There the likelihood of two
sketches, given the set sizes, says whether a pair can reach the threshold, and
the full sets decide. Documents with equal sets are one node throughout.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyscope.llm.hashing import mix
from supplyscope.llm.linking import confirmed_groups
from supplyscope.llm.rows import HASHED_BYTES, keyed, restored, slices
from supplyscope.llm.shingles import components, set_nodes, shingle_sets, texts_of
from supplyscope.session import materialize

#: Registers lie in a grid whose rows and columns are bands: each register serves two.
#: At a similarity of 0.85 one pair in a million shares no band; at 0.3 one in a hundred shares any.
BAND_REGISTERS, GRID_ROWS = 7, 24
REGISTERS = BAND_REGISTERS * GRID_ROWS
#: Bands tried first; they connect most near copies, so that later bands hold few open groups.
FIRST_BANDS = 8
#: Ratio between neighbouring register values, and rate of the exponential hashes.
BASE, RATE = 1.001, 20.0
#: Standard errors below the threshold at which an estimate rules a pair out.
MARGIN = 5.0

_MULTIPLIERS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)
_BANDS = mix(np.arange(5000, 5000 + 2 * GRID_ROWS, dtype=np.uint64))


def registers(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sketches of all non-empty sets, one row of 16-bit registers each."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    low = np.empty((len(starts), REGISTERS))
    if len(starts):
        for i, factor in enumerate(_MULTIPLIERS):
            low[:, i] = np.minimum.reduceat(shingles * factor, starts)
    exponential = -np.log1p(-(low + 1) / 2.0**64 * (1 - 1e-16)) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, 65535).astype("<u2")


def can_reach(threshold: float, own: np.ndarray, n: int, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether the most likely similarity of ``own`` to each other sketch is ``threshold`` or more.

    The likelihood counts registers that are larger, smaller and equal, given
    both set sizes; it has one peak, so its slope at the threshold tells on
    which side the peak lies.
    """
    u = n / (n + sizes)
    v = 1 - u
    step, unit = (BASE - 1) / BASE, np.log(BASE)
    more, fewer = u - v * threshold, v - u * threshold
    possible = (more >= 0) & (fewer >= 0)
    more, fewer = np.maximum(more, 1e-9), np.maximum(fewer, 1e-9)
    larger, smaller = (own > others).sum(axis=1), (own < others).sum(axis=1)
    equal = REGISTERS - larger - smaller
    p, q = (-np.log1p(-x * step) / unit for x in (more, fewer))
    dp, dq = (step / (1 - x * step) / unit for x in (more, fewer))
    slope = equal * (v * dp + u * dq) / np.maximum(1 - p - q, 1e-9) - larger * v * dp / p - smaller * u * dq / q
    return possible & (slope >= 0)


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """A hash of each band's registers, one row per sketch."""
    by_row = sketches.reshape(-1, GRID_ROWS, BAND_REGISTERS)
    by_column = sketches.reshape(-1, BAND_REGISTERS, GRID_ROWS).transpose(0, 2, 1)
    keys = np.broadcast_to(_BANDS, (len(sketches), 2 * GRID_ROWS))
    for k in range(BAND_REGISTERS):
        keys = mix(keys + np.concatenate((by_row[:, :, k], by_column[:, :, k]), axis=1).astype(np.uint64))
    return keys.view(np.int64)


def _screen(percent: int):
    """Rule out pairs whose estimated similarity lies well below ``percent`` hundredths."""
    wanted = percent / 100
    least = wanted - MARGIN * np.sqrt(wanted * (1 - wanted) / REGISTERS)

    def screen(sketches: list[bytes], sizes: np.ndarray) -> Callable[[int, np.ndarray], np.ndarray]:
        table = np.frombuffer(b"".join(sketches), "<u2").reshape(-1, REGISTERS)
        return lambda hub, others: can_reach(least, table[hub], sizes[hub], table[others], sizes[others])

    return screen


def _sketch(rows: DataFrame, width: int) -> DataFrame:
    """Per document its set size, a digest of its set (null if empty) and its bands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, most=HASHED_BYTES):
            shingles, bounds = shingle_sets(part.column("text"), width)
            own = iter(band_keys(registers(shingles, bounds)))
            digests, bands = [], []
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                digests.append(blake2b(shingles[a:b].tobytes(), digest_size=16).digest() if b > a else None)
                bands.append(next(own) if b > a else None)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_hash"), pa.array(np.diff(bounds)), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "text_hash", "n_shingles", "node", "bands"],
            )

    return rows.select("doc_id", "text_hash", "text").mapInArrow(run, "doc_id long, text_hash long, n_shingles long, node binary, bands array<long>")


def _with_registers(texts: DataFrame, width: int) -> DataFrame:
    """Node, text and registers of texts with shingles; computed anew for the few candidates, as all sketches take much more room."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, most=HASHED_BYTES):
            sketches = pa.array([s.tobytes() for s in registers(*shingle_sets(part.column("text"), width))], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("node"), part.column("text"), sketches], ["node", "text", "sketch"])

    return texts.select("node", "text").mapInArrow(run, "node binary, text string, sketch binary")


def _shared_bands(nodes: DataFrame) -> DataFrame:
    """Node, size, bucket and turn of the bands that another node has too; ``nodes`` have a short ``id``, which travels for them."""
    held = []
    for turn, (first, count) in enumerate(((0, FIRST_BANDS), (FIRST_BANDS, 2 * GRID_ROWS - FIRST_BANDS))):
        keys = nodes.select("id", F.explode(F.slice("bands", first + 1, count)).alias("bucket"))
        common = keys.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
        held.append(materialize(keys.join(common, "bucket").withColumn("turn", F.lit(turn)), "shared_bands"))
    return reduce(DataFrame.unionByName, held).join(nodes.select("id", "node", F.col("n_shingles").alias("size")), "id").drop("id")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per input row: doc_id, text_hash, n_shingles, component_id and kept.

    Documents are linked if their shingle sets have a Jaccard similarity of
    ``percent`` hundredths or more; ``component_id`` is the smallest doc_id
    that links reach. Null, empty and blank texts have no shingles and are
    linked with nothing. Repeated rows are equal documents and belong
    together; rows with a null id take part, but never name a component
    unless all its ids are null. Other columns are ignored.
    """
    return _rooted_groups(docs, shingle_words, percent).drop("root")


def _rooted_groups(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The rows of :func:`near_duplicate_groups` with ``root``, which names a group even where ids are null or repeated.

    It is null for documents without shingles.
    """
    rows = keyed(docs)
    sketches = materialize(_sketch(rows, shingle_words), "sketches")
    nodes = materialize(set_nodes(sketches).withColumn("id", F.monotonically_increasing_id()), "distinct_sets")
    groups = confirmed_groups(
        _shared_bands(nodes),
        lambda wanted: _with_registers(texts_of(nodes.select("node", "one"), rows, wanted), shingle_words),
        shingle_words, percent, _screen(percent),
    )
    found = components(sketches.drop("bands"), nodes, groups)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, that with the smallest id.

    Groups are told apart by their texts, so unrelated documents that share an
    id both stay, and of near copies without any id one stays. Documents
    without shingles form no groups and stay; of rows equal in id and text one
    stays.
    """
    groups = _rooted_groups(docs, shingle_words, percent)
    owner = F.coalesce("doc_id", F.lit((1 << 63) - 1))
    alone = F.when(F.col("root").isNull(), F.struct(owner.alias("owner"), F.col("text_hash")))
    chosen = (
        groups.where("kept")
        .groupBy("root", alone.alias("alone"))
        .agg(F.min(F.struct(owner.alias("_owner"), F.col("text_hash").alias("_hash"))).alias("one"))
    )
    rows = keyed(docs, carry=True).withColumn("owner", owner)
    left = rows.join(chosen.select("one.*"), (F.col("owner") == F.col("_owner")) & (F.col("text_hash") == F.col("_hash")))
    return restored(left.dropDuplicates(["owner", "text_hash"]), docs.columns)
