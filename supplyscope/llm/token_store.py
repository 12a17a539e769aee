"""Token ids in a compact binary store.

Ids are replaced by their frequency rank, so common ones need one byte. Each
document's ranks are coded in whole bytes, one to four apiece; the byte counts
stand in a separate control stream, two bits per id. Reading looks up four
counts per control byte in a table and gathers all ids of a batch at once.

A store is a folder with two tables. ``ranks`` lists the ids by rank.
``documents`` holds one row per document in ascending id order: the file part
it lies in, how many ids the documents before it in that part have, its id,
its number of ids, and both streams.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplyscope.llm.rows import keyed, ranges, slices
from supplyscope.llm.word_ids import WordIds

#: Byte counts of the four ids behind every control byte.
_COUNTS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data streams of one document's ranks (each below 2**32)."""
    values = ranks.astype("<u4")
    extra = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    padded = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    padded[: len(values)] = extra
    control = padded.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    used = np.arange(4) <= extra[:, None]
    return control.astype(np.uint8).tobytes(), values.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack(control: np.ndarray, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Ranks of several documents whose streams are joined; ``sizes`` has their numbers of ids."""
    slots = -(-sizes // 4) * 4
    counts = _COUNTS[control].reshape(-1)[ranges(np.cumsum(slots) - slots, sizes)]
    starts = np.cumsum(counts) - counts
    out = np.zeros(len(counts), np.uint32)
    for k in range(4):
        more = counts > k
        out[more] |= data[starts[more] + k].astype(np.uint32) << np.uint32(8 * k)
    return out


class WordTokenizer:
    """A tokenizer file applied word by word; right where no token spans white space."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.size = self.tokenizer.get_vocab_size()
        self.words = WordIds(self._encode)
        self.mark = self.tokenizer.encode(_MARK, add_special_tokens=False).ids
        self.letters = self._letter_table()

    def _letter_table(self) -> dict[int, str] | None:
        """What the merges see of each plain letter, or None if the file does not keep lower-cased letter runs whole."""
        from tokenizers.pre_tokenizers import ByteLevel

        settings = json.loads(self.tokenizer.to_str())
        known = all(settings[part] == _LETTER_RUNS[part] for part in _LETTER_RUNS)
        if not known or any(not _BRACKETED.fullmatch(t["content"]) for t in settings["added_tokens"]):
            return None
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        return {ord(c): as_bytes.pre_tokenize_str(c.lower())[0][0] for c in map(chr, range(0x100)) if _PLAIN_WORD.fullmatch(c)}

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and the bounds of each word's ids.

        Most new words are letters with punctuation behind them. Where the file
        treats these as two pieces, they go straight to its merges, which takes
        a fifth of the time that its patterns need.
        """
        pieces = [self._pieces(w) for w in words] if self.letters else [()] * len(words)
        ids, bounds = self._encode_any([w for w, own in zip(words, pieces) if not own])
        if len(bounds) > len(words):
            return ids, bounds
        others, ends, k = ids.tolist(), bounds.tolist(), 0
        merged: list[int] = []
        stops, merge = [0], self.tokenizer.model.tokenize
        for own in pieces:
            if own:
                for piece in own:
                    merged += [t.id for t in merge(piece)]
            else:
                merged += others[ends[k] : ends[k + 1]]
                k += 1
            stops.append(len(merged))
        return np.array(merged, np.int32), np.array(stops)

    def _pieces(self, word: str) -> tuple[str, ...]:
        """What the merges see of a word of letters with punctuation behind them; nothing for other words."""
        if word.isascii() and word.isalpha():
            return (word.lower(),)
        match = _PLAIN_WORD.fullmatch(word)
        if not match:
            return ()
        run, marks = match.groups()
        return (run.translate(self.letters), marks) if marks else (run.translate(self.letters),)

    def _encode_any(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words of any kind.

        A call has a high fixed cost, so many words go into one text, each with
        a mark behind it. The mark's id cannot come from words without it.
        """
        joined = [f" {_MARK} ".join([*words[i : i + _JOINED_WORDS], ""]) for i in range(0, len(words), _JOINED_WORDS)]
        if joined and len(self.mark) == 1 and sum(text.count(_MARK) for text in joined) == len(words):
            ids = np.concatenate([np.array(e.ids, np.int32) for e in self._batch(joined)])
            marks = ids == self.mark[0]
            ends = np.flatnonzero(marks) - np.arange(len(words))
            return ids[~marks], np.concatenate(([0], ends))
        found = [e.ids for e in self._batch(words)]
        bounds = np.concatenate(([0], np.cumsum([len(x) for x in found], dtype=np.int64)))
        return np.fromiter((i for x in found for i in x), np.int32, int(bounds[-1])), bounds

    def _batch(self, texts: list[str]) -> list:
        return self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's ids start (with the end last)."""
        simpler = [self._simpler(text.replace("\n", " ")) for text in texts]
        words = pc.split_pattern(pa.array(simpler, pa.large_string()), " ")
        return self.words.lookup(words.flatten(), pc.list_value_length(words).to_numpy())

    def _simpler(self, text: str) -> str:
        """A text with the same ids but fewer different words: in lower case, with commas and full stops as words of their own.

        Beyond Latin-1 letters may combine with others before they are
        lower-cased, and an added token counts only as it is written, so texts
        with either stay. So does punctuation where a mark follows another, as
        both are one piece.
        """
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return text
        if not self.letters or "<|" in text:
            return text
        text = text.lower()
        return text if _JOINED_MARKS.search(text) else text.replace(", ", " , ").replace(". ", " . ")


#: A control character that marks word ends in joined texts, and the words that one such text holds.
_MARK, _JOINED_WORDS = "\x01", 100

#: Letters of ASCII and Latin-1, then ASCII punctuation without the apostrophe, which can begin a piece such as 's.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
#: A comma or full stop before a space that may share a piece with the character before it.
_JOINED_MARKS = re.compile(r"[^a-z0-9à-öø-ÿ ][,.] ")
#: Added tokens that no plain word can hold.
_BRACKETED = re.compile(r"<\|\w+\|>")
#: Tokenizer settings under which a plain word is one piece of lower-case letters and one of punctuation.
_LETTER_RUNS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
        ],
    },
}


@lru_cache(maxsize=2)
def _tokenizer(name: str) -> WordTokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
    return WordTokenizer(SparkFiles.get(name))


def _encoded(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Per document its key and its ids, ending with ``end_id``, as little-endian numbers of two or four bytes."""
    docs.sparkSession.sparkContext.addFile(tokenizer_path)
    name = os.path.basename(tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(name)
        for part in slices(batches):
            ids, bounds = tokenizer.encode(part.column("text").to_pylist())
            wide = np.insert(ids, bounds[1:], end_id).astype("<u2" if tokenizer.size <= 1 << 16 else "<u4")
            bounds = bounds + np.arange(len(bounds))
            rows = [wide[a:b].tobytes() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_hash"), pa.array(np.diff(bounds)), pa.array(rows, pa.binary())],
                ["doc_id", "text_hash", "n_tokens", "ids"],
            )

    return keyed(docs).select("doc_id", "text_hash", "text").mapInArrow(
        run, "doc_id long, text_hash long, n_tokens long, ids binary"
    )


def _numbers(raw: bytes, n: int) -> np.ndarray:
    return np.frombuffer(raw, f"<u{len(raw) // n}")


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        ids = [_numbers(*row) for row in zip(batch.column("ids").to_pylist(), batch.column("n_tokens").to_pylist())]
        seen = np.bincount(np.concatenate(ids), minlength=len(total))
        seen[: len(total)] += total
        total = seen
    ids = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "n"])


def write_store(docs: DataFrame, tokenizer_path: str, folder: str, work: str, end_id: int = 2) -> None:
    """Encode ``docs`` (doc_id, text) into a new store in ``folder``.

    Null and empty texts hold only the end id; a null doc_id sorts first;
    repeated rows are stored each. ``work`` is a new shared folder for the
    encoded ids, which are counted first and packed then. The vocabulary is
    the only thing whose size all tasks share.
    """
    spark = docs.sparkSession
    _encoded(docs, tokenizer_path, end_id).write.parquet(work)
    encoded = spark.read.parquet(work)

    counted = encoded.select("n_tokens", "ids").mapInArrow(_count_ids, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    by_rank = Window.orderBy(F.desc("n"), "id")  # one row per vocabulary entry
    counted.select("id", "n", (F.row_number().over(by_rank) - 1).alias("rank")).write.parquet(f"{folder}/ranks")
    ranks = {r["id"]: r["rank"] for r in spark.read.parquet(f"{folder}/ranks").collect()}
    table = np.zeros(max(ranks, default=0) + 1, np.uint32)
    table[list(ranks)] = list(ranks.values())
    shared = spark.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            sizes = batch.column("n_tokens").to_numpy()
            coded = [pack(shared.value[_numbers(*row)]) for row in zip(batch.column("ids").to_pylist(), sizes.tolist())]
            columns = {
                "part": pa.array(np.full(len(sizes), part, np.int64)),
                "before": pa.array(before + np.cumsum(sizes) - sizes),
                "doc_id": batch.column("doc_id"),
                "n_tokens": batch.column("n_tokens"),
                "control": pa.array([c for c, _ in coded], pa.binary()),
                "data": pa.array([d for _, d in coded], pa.binary()),
            }
            before += int(sizes.sum())
            yield pa.RecordBatch.from_pydict(columns)

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = encoded.repartitionByRange(parts, "doc_id", "text_hash").sortWithinPartitions("doc_id", "text_hash")
    ordered.mapInArrow(
        run, "part long, before long, doc_id long, n_tokens long, control binary, data binary"
    ).write.parquet(f"{folder}/documents")


def read_store(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a store: doc_id, start (ids of all documents before it), n_tokens, ids and ids_crc32.

    ``ids`` holds little-endian unsigned 32-bit numbers, of which
    ``ids_crc32`` is the checksum.
    """
    ids = [r["id"] for r in spark.read.parquet(f"{folder}/ranks").orderBy("rank").collect()]  # the vocabulary
    shared = spark.sparkContext.broadcast(np.array(ids, "<u4"))
    stored = spark.read.parquet(f"{folder}/documents")
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = stored.groupBy("part").agg(F.sum("n_tokens").alias("total"))  # one row per file part
    offsets = sizes.select("part", F.coalesce(F.sum("total").over(ahead), F.lit(0)).alias("offset"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            control, data = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8) for c in ("control", "data"))
            sizes = batch.column("n_tokens").to_numpy()
            flat = shared.value[unpack(control, data, sizes)]
            ends = np.cumsum(sizes).tolist()
            rows = [flat[a:b].tobytes() for a, b in zip([0, *ends], ends)]
            columns = {c: batch.column(c) for c in ("doc_id", "start", "n_tokens")}
            yield pa.RecordBatch.from_pydict(columns | {"ids": pa.array(rows, pa.binary()), "ids_crc32": pa.array(map(crc32, rows), pa.int64())})

    placed = stored.join(F.broadcast(offsets), "part").withColumn("start", F.col("offset") + F.col("before"))
    return placed.select("doc_id", "start", "n_tokens", "control", "data").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids binary, ids_crc32 long"
    )
