"""Removal of long byte strings that occur earlier in the corpus.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts
earlier. Equal strings choose the same short gram inside them, the one with
the smallest hash, so each document sends one anchor per chosen gram together
with a hash of the region in which it was chosen:

* Regions that are equal as a whole are settled by their hashes. Repeats met in
  one slice of documents never leave it, so frequent passages stay small.
* Regions that share the gram but differ elsewhere travel as bytes. Their
  suffixes are put in buckets by their first bytes, and buckets are refined by
  sorting on the bucket pointers of later offsets, each pass using the pointers
  of the pass before, until a bucket holds exactly the equal strings.
* A gram with more such regions than a task should hold is refined in parts,
  and strings left in several parts are matched by a 128-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyscope.llm.hashing import SpanHashes, mix
from supplyscope.llm.rows import attach, flat_bytes, keyed, ranges, slices
from supplyscope.session import materialize

#: Bytes of a string that counts as repeated, and of the grams that stand for it.
LENGTH, GRAM = 100, 24
#: Bytes of regions refined at once.
REGION_BYTES = 1 << 20

_LAST = (1 << 63) - 1
_POSITION = np.uint64((1 << 30) - 1)
_FIRST_BYTES = 8

#: ``part`` is null for finished spans; otherwise the row is a region that shares ``gram``.
_SCHEMA = "gram long, content long, doc_id long, text_hash long, start long, stop long"
_COLUMNS = ["gram", "content", "doc_id", "text_hash", "start", "stop"]


def anchors(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text number, gram hash, region hash, start and stop of all regions; offsets count from the slice's start.

    A region holds all strings, one start after another, that choose the same gram.
    """
    n = len(data) - LENGTH + 1
    if n <= 0:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    hashes = SpanHashes(data)
    places = np.arange(len(data) - GRAM + 1)
    grams = hashes.of(places, places + GRAM)
    least = (grams & ~_POSITION) | places.astype(np.uint64)
    width, reach = 1, LENGTH - GRAM + 1
    while width < reach:
        step = min(width, reach - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    chosen = (least & _POSITION).astype(np.int64)
    starts = np.arange(n)
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))[:n]
    inside = starts + LENGTH <= at[text + 1]
    starts, chosen, text = starts[inside], chosen[inside], text[inside]
    if not len(starts):
        return tuple(np.empty(0, np.int64) for _ in range(5))
    new = np.append(True, (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1]))
    first = starts[new]
    stop = starts[np.append(new[1:], True)] + LENGTH
    content = mix(hashes.of(first, stop) + (chosen[new] - first).astype(np.uint64))
    return text[new], grams[chosen[new]].view(np.int64), content.view(np.int64), first, stop


def _merged(doc: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of each document, sorted and joined where they touch; needs few overlaps beyond neighbours."""
    order = np.lexsort((stop, start, doc))
    doc, start, stop = doc[order], start[order], stop[order]
    if not len(doc):
        return doc, start, stop
    base = doc.astype(np.int64) * (int(stop.max()) + 2)
    reach = np.maximum.accumulate(base + stop)
    new = np.append(True, base[1:] + start[1:] > reach[:-1])
    ends = np.append(np.flatnonzero(new)[1:] - 1, len(doc) - 1)
    return doc[new], start[new], reach[ends] - base[new]


def _batch(gram, content, doc_id, text_hash, start, stop) -> pa.RecordBatch:
    arrays = [gram, content, doc_id, text_hash, start, stop]
    return pa.RecordBatch.from_arrays([a if isinstance(a, pa.Array) else pa.array(a, pa.int64()) for a in arrays], _COLUMNS)


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        data, at = flat_bytes(part.column("text"))
        doc_id, text_hash = (part.column(c).to_numpy() for c in ("owner", "text_hash"))
        text, gram, content, start, stop = anchors(data, at)
        start, stop = start - at[text], stop - at[text]
        order = np.lexsort((start, text_hash[text], doc_id[text], content, gram))
        text, gram, content, start, stop = (x[order] for x in (text, gram, content, start, stop))
        new = np.ones(len(text), bool)
        new[1:] = (gram[1:] != gram[:-1]) | (content[1:] != content[:-1])
        yield _batch(gram[new], content[new], doc_id[text[new]], text_hash[text[new]], start[new], stop[new])
        first = np.maximum.accumulate(np.where(new, np.arange(len(text)), 0))
        twin = (doc_id[text] == doc_id[text[first]]) & (text_hash[text] == text_hash[text[first]]) & (start == start[first])
        text, start, stop = _merged(text[~twin], start[~twin], stop[~twin])
        spread = mix(text_hash[text].view(np.uint64)).view(np.int64)
        yield _batch(spread, pa.nulls(len(text), pa.int64()), doc_id[text], text_hash[text], start, stop)


def _settle_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Over rows sorted by gram, region hash and document: spans to remove, and regions that need their bytes."""
    held = None  # the last region of the gram that the next batch may go on with, and whether it was passed on
    for batch in batches:
        done = batch.column("content").is_null().to_numpy(zero_copy_only=False)
        if done.any():
            mask = pa.array(done)
            spans = batch.filter(mask)
            yield _batch(pa.nulls(spans.num_rows, pa.int64()), *(spans.column(c) for c in _COLUMNS[1:]))
            batch = batch.filter(pa.array(~done))
        if not batch.num_rows:
            continue
        table = np.stack([c.to_numpy() for c in batch.columns])
        passed = np.zeros(table.shape[1], bool)
        if held is not None:
            table = np.concatenate((held[0], table), axis=1)
            passed = np.append(held[1], passed)
        gram, content = table[0], table[1]
        new_gram = np.append(True, gram[1:] != gram[:-1])
        new = new_gram | np.append(True, content[1:] != content[:-1])
        run = np.cumsum(new_gram) - 1
        contents = np.bincount(run, weights=new + passed)
        first = np.maximum.accumulate(np.where(new, np.arange(len(gram)), 0))
        repeat = ~new & (table[2:5] != table[2:5, first]).any(axis=0)
        send = new & ~passed & (contents[run] > 1)
        last = first[-1]
        held = table[:, last : last + 1], np.array([contents[run[-1]] > 1])
        yield _batch(pa.nulls(int(repeat.sum()), pa.int64()), *table[1:, repeat])
        yield _batch(*table[:, send])


def _cut_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        for row in part.to_pylist():
            body = row["text"].encode()
            wanted = row["regions"]
            yield pa.RecordBatch.from_pydict(
                {
                    "gram": pa.array([r["gram"] for r in wanted], pa.int64()),
                    "doc_id": pa.array([row["owner"]] * len(wanted), pa.int64()),
                    "text_hash": pa.array([row["text_hash"]] * len(wanted), pa.int64()),
                    "start": pa.array([r["start"] for r in wanted], pa.int64()),
                    "region": pa.array([body[r["start"] : r["stop"]] for r in wanted], pa.binary()),
                }
            )


def string_buckets(data: np.ndarray, ends: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """A bucket pointer for each position; equal where the next ``length`` bytes are equal.

    ``ends`` has the end of each position's region. Positions with fewer bytes
    left in it share a bucket with no other.
    """
    n = len(data)
    padded = np.concatenate((data, np.zeros(_FIRST_BYTES, np.uint8)))
    codes = np.zeros(n, np.uint64)
    for k in range(_FIRST_BYTES):
        codes = codes << np.uint64(8) | padded[k : k + n]
    places = np.arange(n)
    order = np.argsort(codes)
    new = np.append(True, codes[order[1:]] != codes[order[:-1]])
    pointer = np.empty(n, np.int64)
    pointer[order] = np.maximum.accumulate(np.where(new, places, 0))
    depth = _FIRST_BYTES
    while depth < length:
        step = min(depth, length - depth)
        open_ = np.bincount(pointer, minlength=n)[pointer] > 1
        fits = places + depth + step <= ends
        active = np.flatnonzero(open_ & fits)
        keys = pointer[active] * (2 * n) + pointer[active + step]
        pointer = np.where(open_ & ~fits, n + places, pointer)
        order = np.argsort(keys, kind="stable")
        active, keys = active[order], keys[order]
        bucket = keys // (2 * n)
        rank = np.arange(len(keys))
        head = np.append(True, bucket[1:] != bucket[:-1])[: len(keys)]
        new = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
        offset = rank - np.maximum.accumulate(np.where(head, rank, 0)) if len(keys) else rank
        if len(keys):
            pointer[active] = bucket + offset[np.maximum.accumulate(np.where(new, rank, 0))]
        depth += step
    return pointer


def _refine(rows: dict[str, np.ndarray], regions: list[bytes], parted: bool) -> Iterator[pa.RecordBatch]:
    """Spans of strings that an earlier region holds too; of a gram in parts, also all strings that are left."""
    order = np.lexsort((rows["start"], rows["text_hash"], rows["doc_id"], rows["gram"]))
    rows = {k: v[order] for k, v in rows.items()}
    new = np.zeros(len(order), bool)
    new[:1] = True
    for values in rows.values():
        new[1:] |= values[1:] != values[:-1]  # repeated documents send their regions again
    rows = {k: v[new] for k, v in rows.items()}
    regions = [regions[i] for i in order[new]]
    sizes = np.array([len(r) for r in regions], np.int64)
    data = np.frombuffer(b"".join(regions), np.uint8)
    begins = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(regions)), sizes)
    pointer = string_buckets(data, (begins + sizes)[owner])
    strings = ranges(begins, sizes - LENGTH + 1)
    kept = np.zeros(len(data), bool)
    # regions of a gram lie in document order; the same string can't belong to two grams
    kept[strings[np.unique(pointer[strings], return_index=True)[1]]] = True
    gone = strings[~kept[strings]]
    region = owner[gone]
    start = gone - begins[region] + rows["start"][region]
    region, start, stop = _merged(region, start, start + LENGTH)
    yield _batch(pa.nulls(len(region), pa.int64()), pa.nulls(len(region), pa.int64()), rows["doc_id"][region], rows["text_hash"][region], start, stop)
    if parted:
        left = strings[kept[strings]]
        region = owner[left]
        start = left - begins[region] + rows["start"][region]
        hashes = SpanHashes(data).of(left, left + LENGTH).view(np.int64)
        again = SpanHashes(data[::-1]).of(len(data) - left - LENGTH, len(data) - left).view(np.int64)
        yield _batch(hashes, again, rows["doc_id"][region], rows["text_hash"][region], start, start + LENGTH)


def _refine_regions(most: int):
    """Refine a stream of regions sorted by gram, about ``most`` bytes at once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size, parted = 0, None

        def flush(whole: pa.Table, parted: bool) -> Iterator[pa.RecordBatch]:
            if whole.num_rows:
                columns = {c: whole.column(c).to_numpy() for c in ("gram", "doc_id", "text_hash", "start")}
                yield from _refine(columns, whole.column("region").to_pylist(), parted)

        for batch in slices(batches, "region", most):
            held.append(batch)
            size += batch.column("region").nbytes
            if size < most:
                continue
            whole = pa.Table.from_batches(held)
            grams = whole.column("gram").to_numpy()
            cut = int(np.searchsorted(grams, grams[-1]))  # the last gram may go on
            ahead = int(np.searchsorted(grams, parted, side="right")) if parted is not None else 0
            if cut == 0 and grams[0] == grams[-1]:
                yield from flush(whole, True)
                parted, held, size = grams[-1], [], 0
                continue
            yield from flush(whole.slice(0, ahead), True)
            yield from flush(whole.slice(ahead, cut - ahead), False)
            rest = whole.slice(cut)
            parted, held, size = None, rest.to_batches(), rest.column("region").nbytes
        if held:
            whole = pa.Table.from_batches(held)
            ahead = int(np.searchsorted(whole.column("gram").to_numpy(), parted, side="right")) if parted is not None else 0
            yield from flush(whole.slice(0, ahead), True)
            yield from flush(whole.slice(ahead), False)

    return run


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        kept, removed, runs = [], [], []
        for body, starts, stops in zip(*(part.column(c).to_pylist() for c in ("text", "starts", "stops"))):
            body = body.encode()
            if starts:
                starts, stops = np.array(starts), np.array(stops)
                _, starts, stops = _merged(np.zeros(len(starts), np.int64), starts, stops)
                edges = [0, *np.stack((starts, stops), axis=1).ravel().tolist(), len(body)]
                kept.append(b"".join(body[a:b] for a, b in zip(edges[::2], edges[1::2])))
            else:
                starts = ()
                kept.append(body)
            removed.append(len(body) - len(kept[-1]))
            runs.append(len(starts))
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array([len(k) + r for k, r in zip(kept, removed)], pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def remove_repeated_bytes(docs: DataFrame, region_bytes: int = REGION_BYTES) -> DataFrame:
    """One row per input row: doc_id, n_bytes, n_removed, n_spans and the kept bytes.

    Earlier means in a document with a smaller doc_id, or further ahead in the
    same one. Strings are judged on the input, so a passage stays where it
    occurs first. Null and short texts lose nothing. Repeated rows are one
    document and lose the same bytes; rows that share only the id are ordered
    by a hash of their texts; null ids come last. Cuts may fall inside a
    character, so the rest is binary. Other columns are ignored.
    """
    rows = keyed(docs)
    owned = rows.select("doc_id", "text_hash", "text", F.coalesce("doc_id", F.lit(_LAST)).alias("owner"))
    found = owned.select("owner", "text_hash", "text").mapInArrow(_find_anchors, _SCHEMA)
    order = ["gram", "content", "doc_id", "text_hash", "start"]
    settled = materialize(
        found.repartition("gram").sortWithinPartitions(*order).mapInArrow(_settle_regions, _SCHEMA), "repeated_regions"
    )
    wanted = (
        settled.where("gram is not null")
        .groupBy(F.col("doc_id").alias("_owner"), F.col("text_hash").alias("_hash"))
        .agg(F.collect_list(F.struct("gram", "start", "stop")).alias("regions"))
    )
    regions = (
        owned.join(wanted, (F.col("owner") == F.col("_owner")) & (F.col("text_hash") == F.col("_hash")))
        .select("owner", "text_hash", "text", "regions")
        .mapInArrow(_cut_regions, "gram long, doc_id long, text_hash long, start long, region binary")
    )
    refined = materialize(
        regions.repartition("gram").sortWithinPartitions("gram").mapInArrow(_refine_regions(region_bytes), _SCHEMA),
        "refined_regions",
    )
    strings = refined.where("gram is not null")
    earliest = strings.groupBy("gram", "content").agg(F.min(F.struct("doc_id", "text_hash", "start")).alias("first"))
    later = strings.join(earliest, ["gram", "content"]).where(F.struct("doc_id", "text_hash", "start") > F.col("first"))
    columns = ["doc_id", "text_hash", "start", "stop"]
    spans = settled.where("gram is null").select(columns).union(refined.where("gram is null").select(columns)).union(later.select(columns))
    removed = spans.groupBy("doc_id", "text_hash").agg(
        F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops")
    )
    removed = removed.withColumn("doc_id", F.nullif("doc_id", F.lit(_LAST)))
    return attach(rows, removed).select("doc_id", "text", "starts", "stops").mapInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
