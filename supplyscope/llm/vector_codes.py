"""Compression of vectors to a few codebook indexes per vector.

Components become integers, vectors are cut into equal parts, and every part is
replaced by the index of its nearest codebook entry. Codebooks are fitted in
rounds over all vectors; a round adds up small per-task sums, so only the
codebooks themselves ever reach the driver.

Nearest entries come from a trie over the distinct parts of a block. Parts in
lexicographic order are the trie's leaves in depth-first order; a node adds its
own component to the distances that its parent holds, so parts with a common
prefix share that work. A leaf takes the smallest distance and counts with the
number of vectors that hold the part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Components are multiplied by this and rounded down.
SCALE = 4096
PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: Largest absolute component: squared distances then fit in 64 bits.
LARGEST = 1 << 15
#: Vectors that share a trie.
BLOCK_VECTORS = 1 << 16


@dataclass(frozen=True)
class Codebooks:
    """Entries by part, entry and component."""

    entries: np.ndarray

    @property
    def digest(self) -> str:
        """SHA-256 of all components as decimal numbers joined by commas."""
        return sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of and squared distance to the nearest of ``entries`` for distinct, sorted ``parts``; ties go to the lower index."""
    n, width = parts.shape
    distances, node = np.zeros((1, len(entries)), np.int64), np.zeros(n, np.int64)
    opens = np.zeros(n, bool)
    opens[:1] = True
    for k in range(width):
        opens[1:] |= parts[1:, k] != parts[:-1, k]
        first = np.flatnonzero(opens)
        distances = distances[node[first]] + (parts[first, k, None] - entries[:, k]) ** 2
        node = np.cumsum(opens) - 1
    best = distances.argmin(axis=1)
    return best, distances[np.arange(len(best)), best]


def _distinct(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct rows in lexicographic order, the place of each row among them, and how often each occurs."""
    order = np.lexsort(parts.T[::-1])
    rows = parts[order]
    new = np.append(True, (rows[1:] != rows[:-1]).any(axis=1))
    place = np.empty(len(parts), np.int64)
    place[order] = np.cumsum(new) - 1
    return rows[new], place, np.diff(np.append(np.flatnonzero(new), len(parts)))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows in blocks of about ``BLOCK_VECTORS``, with their integer components."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= BLOCK_VECTORS:
            yield _block(held)
            held, size = [], 0
    if size:
        yield _block(held)


def _block(batches: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(batches)
    flat = pa.concat_arrays([c.flatten() for c in table.column("vector").chunks])
    return table, flat.to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)


def _integers(vectors: DataFrame) -> DataFrame:
    """Vectors without a null or non-finite component as arrays of whole numbers in column vector."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def whole(x: Column) -> Column:
        too_large = F.raise_error("a vector component is too large to compress").cast("bigint")
        return F.when(F.abs(x) <= LARGEST, F.floor(x * SCALE)).otherwise(too_large)

    label = F.col("label") if "label" in vectors.columns else F.lit(None).cast("int").alias("label")
    kept = vectors.where(vector.isNotNull() & finite & (F.size("embedding") > 0))
    return kept.select(F.col("vec_id").cast("long").alias("vec_id"), label, F.transform(vector, whole).alias("vector"))


def fit(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks | None:
    """Codebooks after ``rounds`` rounds over all vectors, or None if there are none.

    They start with the parts of the vectors with the smallest ids. In each
    round every entry moves to the rounded-down mean of the parts nearest to
    it; an entry that is nearest to none stays.
    """
    rows = _integers(vectors)
    first = rows.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).collect()
    if not first:
        return None
    width = len(first[0].vector)
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    books = np.array([r.vector for r in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        sums = (
            rows.select("vector").mapInArrow(_part_sums(books), "part int, entry int, place int, total long, n long")
            .groupBy("part", "entry", "place")
            .agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
        )
        books = books.copy()
        for r in sums.collect():  # one row per codebook component
            books[r.part, r.entry, r.place] = r.total // r.n
    return Codebooks(books)


def _part_sums(books: np.ndarray):
    """Per task and codebook component: the sum over the parts nearest to its entry, and their number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for _, vectors in _blocks(batches):
            for part, columns in enumerate(np.split(vectors, len(books), axis=1)):
                leaves, _, weights = _distinct(columns)
                best, _ = nearest_entries(leaves, books[part])
                np.add.at(totals[part], best, leaves * weights[:, None])
                np.add.at(counts[part], best, weights)
        part, entry, place = np.nonzero(np.broadcast_to(counts[:, :, None], books.shape))
        columns = [part.astype(np.int32), entry.astype(np.int32), place.astype(np.int32), totals[part, entry, place], counts[part, entry]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["part", "entry", "place", "total", "n"])

    return run


def compress(vectors: DataFrame, codebooks: Codebooks | None) -> DataFrame:
    """Per vector: vec_id, label, code (one byte per part) and error, the squared distance between vector and code.

    Vectors that are null or hold a null or non-finite component are left out,
    as for :func:`fit`; a component beyond ``LARGEST`` stops the job. Repeated
    rows are each coded. Other columns are ignored.
    """
    rows = _integers(vectors)
    if codebooks is None:
        return rows.select("vec_id", "label", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")).limit(0)
    books = codebooks.entries

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, vectors in _blocks(batches):
            codes, error = np.empty((len(vectors), len(books)), np.uint8), np.zeros(len(vectors), np.int64)
            for part, columns in enumerate(np.split(vectors, len(books), axis=1)):
                leaves, place, _ = _distinct(columns)
                best, distance = nearest_entries(leaves, books[part])
                codes[:, part] = best[place]
                error += distance[place]
            out = table.select(["vec_id", "label"]).append_column("code", pa.array([c.tobytes() for c in codes], pa.binary()))
            yield from out.append_column("error", pa.array(error)).combine_chunks().to_batches()

    label = dict(rows.dtypes)["label"]
    return rows.mapInArrow(run, f"vec_id long, label {label}, code binary, error long")


def with_label_error(codes: DataFrame) -> DataFrame:
    """``codes`` with label_error: the error summed over all vectors of the same label, null being one."""
    sums = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(sums, F.col("label").eqNullSafe(F.col("_label"))).drop("_label")
