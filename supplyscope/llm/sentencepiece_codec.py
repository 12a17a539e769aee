"""SentencePiece BPE encoding and decoding with vectorised merge rounds.

A text splits into words that no vocabulary piece spans. The distinct words of
a slice are encoded together: their characters lie in one flat symbol array,
each round finds every word's best pair by a segmented minimum of pair ranks,
merges its occurrences from the left in all words at once and compacts the
array, until no pair is left. Characters without a piece become byte pieces.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from supplyscope.llm.rows import keyed, slices
from supplyscope.llm.word_ids import WordIds

SPACE = "▁"
_NONE = np.int64(1) << 40
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6


class PieceCodec:
    """Encoder and decoder for one SentencePiece BPE model with byte fallback."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        norm = proto.normalizer_spec
        if (
            proto.trainer_spec.model_type != 2
            or not proto.trainer_spec.byte_fallback
            or norm.precompiled_charsmap
            or norm.remove_extra_whitespaces
            or not norm.add_dummy_prefix
        ):
            raise ValueError("only BPE models with byte fallback, a leading space and no text normalisation are supported")
        pieces = [p.piece for p in proto.pieces]
        kinds = np.array([p.type for p in proto.pieces])
        if not set(kinds.tolist()) <= {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}:
            raise ValueError("user-defined and unused pieces are not supported")
        normal = {pieces[i]: i for i in np.flatnonzero(kinds == _NORMAL).tolist()}
        if any(re.search(f"[^{SPACE}]{SPACE}|\n", p) for p in normal):
            raise ValueError("a piece spans words")
        self.size = len(pieces)
        self.byte_ids = np.zeros(256, np.int64)
        for i in np.flatnonzero(kinds == _BYTE).tolist():
            self.byte_ids[int(pieces[i][1:-1], 16)] = i
        self.char_ids = {ord(p): i for p, i in normal.items() if len(p) == 1}

        scores = np.array([-p.score for p in proto.pieces])
        rank = np.unique(scores, return_inverse=True)[1]
        pairs = [
            (normal[p[:k]] * self.size + normal[p[k:]], i)
            for p, i in normal.items()
            for k in range(1, len(p))
            if p[:k] in normal and p[k:] in normal
        ]
        table = np.array(sorted(pairs), np.int64).reshape(-1, 2)
        self.pair_keys, self.pair_ids = table[:, 0].copy(), table[:, 1].copy()
        self.pair_ranks = rank[self.pair_ids].astype(np.int64)

        self.kinds = kinds
        self.shown = np.array([p.replace(SPACE, " ") for p in pieces], object)
        self.shown[kinds == _CONTROL] = ""
        self.shown[kinds == _UNKNOWN] = " ⁇ "
        self.digits = np.array([str(i) for i in range(self.size)], object)
        self.words = WordIds(self.encode_words)

    def _pair(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged id of each pair of symbols; pairs without a piece rank last."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        known = (self.pair_keys[at] == key) & (left >= 0) & (right >= 0)
        return np.where(known, self.pair_ranks[at], _NONE), np.where(known, self.pair_ids[at], -1)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, each with a space before it, and where each word's ids start."""
        text = " " + " ".join(words)
        chars = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        chars[chars == 32] = ord(SPACE)
        distinct, inverse = np.unique(chars, return_inverse=True)
        # a character without a piece is kept as its negative code until the end
        symbol = np.array([self.char_ids.get(c, -c - 1) for c in distinct.tolist()], np.int64)[inverse]
        word = np.repeat(np.arange(len(words)), sizes)
        rank, merged = self._pair(symbol, np.append(symbol[1:], -1))
        rank[np.cumsum(sizes) - 1] = _NONE
        done_word, done_symbol = [], []
        while len(symbol):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            least = np.minimum.reduceat(rank, starts)
            lengths = np.diff(np.append(starts, len(rank)))
            best = np.repeat(least, lengths)
            if (least == _NONE).any():  # finished words leave the array
                alive = best < _NONE
                done_word.append(word[~alive])
                done_symbol.append(symbol[~alive])
                symbol, word, rank, merged, best = (x[alive] for x in (symbol, word, rank, merged, best))
                if not len(symbol):
                    break
            at = self._leftmost(symbol, word, rank, merged, best)
            symbol[at] = merged[at]
            keep = np.ones(len(symbol), bool)
            keep[at + 1] = False
            place = np.cumsum(keep) - 1
            symbol, word, rank, merged = symbol[keep], word[keep], rank[keep], merged[keep]
            now = place[at]
            changed = np.concatenate((now, now[now > 0] - 1))  # pairs with a merged symbol on either side
            after = np.minimum(changed + 1, len(symbol) - 1)
            new_rank, merged[changed] = self._pair(symbol[changed], symbol[after])
            rank[changed] = np.where((after > changed) & (word[after] == word[changed]), new_rank, _NONE)
        word, symbol = np.concatenate(done_word), np.concatenate(done_symbol)
        back = np.argsort(word, kind="stable")
        word, symbol = self._with_bytes(word[back], symbol[back])
        return symbol, np.searchsorted(word, np.arange(len(words) + 1))

    def _leftmost(self, symbol, word, rank, merged, best) -> np.ndarray:
        """Positions to merge now: each word's best pair, repeated occurrences without overlap.

        Merging several occurrences at once equals merging them one by one
        unless a merged symbol forms a pair at least as good with a
        neighbour; such words merge their first occurrence only.
        """
        at = np.flatnonzero(rank == best)
        again = word[at[1:]] == word[at[:-1]]
        if not again.any():
            return at
        many = np.append(False, again) | np.append(again, False)
        single, at = at[~many], at[many]
        run = np.cumsum(np.append(True, np.diff(at) != 1))  # occurrences that overlap: every second one counts
        first = at[np.append(True, np.diff(run) != 0)]
        at = at[(at - first[run - 1]) % 2 == 0]
        new = merged[at]
        behind = np.maximum(at - 1, 0)
        before = np.where((at > 0) & (word[behind] == word[at]), symbol[behind], -1)
        joined = np.append(False, (np.diff(at) == 2) & (word[at[1:]] == word[at[:-1]]))
        before[joined] = new[:-1][joined[1:]]
        beyond = np.minimum(at + 2, len(symbol) - 1)
        follower = np.where((at + 2 < len(symbol)) & (word[beyond] == word[at]), symbol[beyond], -1)
        risky = np.minimum(self._pair(before, new)[0], self._pair(new, follower)[0]) <= best[at]
        if risky.any():
            slow = np.isin(word[at], word[at[risky]])
            lead = np.append(True, word[at[1:]] != word[at[:-1]])
            at = at[~slow | lead]
        return np.sort(np.concatenate((single, at)))

    def _with_bytes(self, word: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters without a piece by the ids of their UTF-8 bytes."""
        unknown = np.flatnonzero(symbol < 0)
        if not len(unknown):
            return word, symbol
        encoded = [chr(c).encode() for c in (-symbol[unknown] - 1).tolist()]
        lengths = np.ones(len(symbol), np.int64)
        lengths[unknown] = [len(b) for b in encoded]
        out = np.repeat(symbol, lengths)
        out[out < 0] = self.byte_ids[np.frombuffer(b"".join(encoded), np.uint8)]
        return np.repeat(word, lengths), out

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's ids start (with the end last)."""
        words, counts = [], []
        for text in texts:
            text = text.replace(SPACE, " ")
            found = [w[1:] for w in _SPACED.findall(" " + text)] if "  " in text or text[:1] == " " else text.split(" ") if text else []
            words += found
            counts.append(len(found))
        return self.words.lookup(pa.array(words, pa.large_string()), counts)

    def decode(self, ids: np.ndarray) -> str:
        """The text of one document's ids, without the space put before its first piece."""
        if not len(ids):
            return ""
        kinds = self.kinds[ids]
        parts = self.shown[ids]
        raw = np.flatnonzero(kinds == _BYTE)
        if len(raw):
            values = np.argsort(self.byte_ids)[np.searchsorted(np.sort(self.byte_ids), ids[raw])].astype(np.uint8)
            if (values < 128).all():
                parts[raw] = _ASCII[values]
            else:
                parts[raw] = ""
                for run in np.split(np.arange(len(raw)), np.flatnonzero(np.diff(raw) != 1) + 1):
                    parts[raw[run[0]]] = _text_of_bytes(values[run].tobytes())
        text = "".join(parts.tolist())
        first = np.flatnonzero(kinds != _CONTROL)
        return text[1:] if len(first) and kinds[first[0]] == _NORMAL and text.startswith(" ") else text


#: A word and the run of spaces before it.
_SPACED = re.compile(" +[^ ]*")
_ASCII = np.array([chr(i) for i in range(128)], object)


def _text_of_bytes(raw: bytes) -> str:
    """UTF-8 text in which every byte outside a valid character becomes U+FFFD."""
    out = []
    while raw:
        try:
            out.append(raw.decode())
            break
        except UnicodeDecodeError as e:
            out.append(raw[: e.start].decode() + "�")
            raw = raw[e.start + 1 :]
    return "".join(out)


@lru_cache(maxsize=2)
def _codec(name: str) -> PieceCodec:
    with open(SparkFiles.get(name), "rb") as f:
        return PieceCodec(f.read())


@contextmanager
def _task_codec(name: str) -> Iterator[PieceCodec]:
    """The worker's codec; words are remembered for one task only, as the worker lives on and serves other jobs."""
    codec = _codec(name)
    try:
        yield codec
    finally:
        codec.words.forget()


ROUND_TRIP_SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, round_trip boolean"


def _ship(docs: DataFrame, model_path: str) -> str:
    docs.sparkSession.sparkContext.addFile(model_path)
    return os.path.basename(model_path)


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """Token ids per document: doc_id, n_tokens, ids, and whether decoding them gives the text back.

    Null and empty texts have no ids; repeated rows are encoded each; other
    columns are ignored. The model file travels to the executors with the job.
    """
    name = _ship(docs, model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _task_codec(name) as codec:
            for part in slices(batches):
                texts = part.column("text").to_pylist()
                ids, bounds = codec.encode(texts)
                same = [codec.decode(ids[a:b]) == t for t, a, b in zip(texts, bounds[:-1].tolist(), bounds[1:].tolist())]
                arrays = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(bounds)), arrays, pa.array(same)],
                    ["doc_id", "n_tokens", "ids", "round_trip"],
                )

    return keyed(docs).select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids array<int>, round_trip boolean")


def round_trip(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode every document, decode its ids, and report digests of both.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by
    commas), decoded_sha256 (of the decoded UTF-8 text) and whether the
    decoded text equals the input. Rows are treated as in :func:`encode`.
    """
    name = _ship(docs, model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _task_codec(name) as codec:
            for part in slices(batches):
                texts = part.column("text").to_pylist()
                ids, bounds = codec.encode(texts)
                listed, decoded, same = [], [], []
                for text, start, stop in zip(texts, bounds[:-1].tolist(), bounds[1:].tolist()):
                    own = ids[start:stop]
                    back = codec.decode(own)
                    listed.append(sha256(",".join(codec.digits[own].tolist()).encode()).hexdigest())
                    decoded.append(sha256(back.encode()).hexdigest())
                    same.append(back == text)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(bounds)), pa.array(listed), pa.array(decoded), pa.array(same)],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "round_trip"],
                )

    return keyed(docs).select("doc_id", "text").mapInArrow(run, ROUND_TRIP_SCHEMA)
