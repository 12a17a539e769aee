"""Quality rules on repetition inside a text, from a suffix array over its words.

All texts of a slice share one suffix array in which suffixes of different
texts never compare equal. Buckets of equal prefixes double in length each
round, and only buckets with several suffixes are sorted again. Common
prefixes of neighbours give the longest repeat at every word; together these
cover exactly the maximal repeated passages. A text is dropped if these cover
too much of it, if those longer than ordinary phrases cover more than a little,
or if a single one is as long as a pasted section, however long the text is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from supplyscope.llm.hashing import SpanHashes, mix, word_spans
from supplyscope.llm.rows import flat_bytes, keyed, slices

#: Repeated passages count from this many words.
MIN_REPEAT_WORDS = 6
#: Largest part of a text's words that repeated passages may cover.
MAX_COVERED = 0.4
#: Passages from this many words are longer than ordinary phrases and may cover only this part.
MIN_LONG_WORDS, MAX_LONG_COVERED = 16, 0.1
#: Most words of a single repeated passage, in texts of any length.
MAX_LONGEST = 200
#: Texts with fewer words, or more percent of words in repeated three-word windows, fail the base rules.
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50

SYMBOLS = b"#*$%&|<>"

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, n_covered_words long, longest_repeat long"
)


def longest_repeats(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each word, the most words from there on that also start elsewhere in the same text.

    ``words`` has a hash per word, ``bounds`` where each text starts (with the end last).
    """
    n = len(words)
    longest = np.zeros(n, np.int64)
    if not n:
        return longest
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    stop = bounds[1:][text]
    keys = mix(words + text.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(keys)
    new = np.append(True, keys[order[1:]] != keys[order[:-1]])
    rank = np.empty(n, np.int32)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    levels, length = [rank], 1
    while True:
        shared = ~new | ~np.append(new[1:], True)  # places in buckets of several suffixes
        places = np.flatnonzero(shared)
        if not len(places):
            break
        suffix = order[places]
        after = suffix + length
        follow = np.where(after < stop[suffix], rank[np.minimum(after, n - 1)], -1)
        bucket = rank[suffix].astype(np.int64)
        combined = bucket * (n + 1) + follow + 1
        inner = np.argsort(combined, kind="stable")
        order[places] = suffix[inner]
        combined = combined[inner]
        new[places] = np.append(True, combined[1:] != combined[:-1])
        rank = rank.copy()
        rank[order[places]] = np.maximum.accumulate(np.where(new[places], places, 0))
        levels.append(rank)
        length *= 2
    # common prefix of each suffix with the one before it in the array
    pairs = np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]]) + 1
    left, right = order[pairs - 1].copy(), order[pairs].copy()
    common = np.zeros(len(pairs), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        fits = np.maximum(left, right) < stop[order[pairs]]
        same = fits & (levels[k][np.minimum(left, n - 1)] == levels[k][np.minimum(right, n - 1)])
        step = same.astype(np.int64) << k
        left += step
        right += step
        common += step
    np.maximum.at(longest, order[pairs - 1], common)
    np.maximum.at(longest, order[pairs], common)
    return longest


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each text."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return total[bounds[1:]] - total[bounds[:-1]]


def _covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` words lie in any of the spans."""
    depth = np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths, minlength=n + 1)
    return np.cumsum(depth[:n]) > 0


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """The columns of :func:`apply_rules` but doc_id, for a slice of texts."""
    data, at = flat_bytes(texts)
    starts, stops, bounds = word_spans(data, at)
    n_words = np.diff(bounds)
    hashes = SpanHashes(data)

    character = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    breaks = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate((at[:-1][np.diff(at) > 0], breaks + 1)))
    line_starts = line_starts[line_starts < len(data)]
    nearest = np.append(breaks, len(data))[np.searchsorted(breaks, line_starts)]
    owner = np.searchsorted(at, line_starts, side="right") - 1
    line_stops = np.minimum(nearest, at[owner + 1])
    worded = np.searchsorted(starts, line_stops) > np.searchsorted(starts, line_starts)
    owner = owner[worded]
    lines = mix(hashes.of(line_starts[worded], line_stops[worded]) + owner.astype(np.uint64))
    first = np.unique(lines, return_index=True)[1]
    n_texts = len(at) - 1
    n_dup_lines = np.bincount(owner, minlength=n_texts) - np.bincount(owner[first], minlength=n_texts)

    longest = longest_repeats(hashes.of(starts, stops), bounds)
    windows = np.flatnonzero(longest >= 3)
    n_repeat = _sums(_covered(windows, np.full(len(windows), 3), len(starts)), bounds)
    passages = np.flatnonzero(longest >= MIN_REPEAT_WORDS)
    n_covered = _sums(_covered(passages, longest[passages], len(starts)), bounds)
    long = passages[longest[passages] >= MIN_LONG_WORDS]
    n_long = _sums(_covered(long, longest[long], len(starts)), bounds)
    most = np.zeros(n_texts, np.int64)
    np.maximum.at(most, np.searchsorted(bounds, passages, side="right") - 1, longest[passages])

    repetitive = (n_covered > MAX_COVERED * n_words) | (n_long > MAX_LONG_COVERED * n_words) | (most > MAX_LONGEST)
    failed = (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEAT_PERCENT * n_words)
    return {
        "n_words": n_words,
        "word_chars": _sums(character[stops] - character[starts], bounds),
        "n_symbols": _sums(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)), at),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat,
        "base_failed": failed,
        "kept": ~failed & ~repetitive,
        "n_covered_words": n_covered,
        "longest_repeat": most,
    }


def apply_rules(docs: DataFrame) -> DataFrame:
    """One row per document with its measures and whether it is kept.

    Words are runs of characters other than blanks; ``n_dup_lines`` counts
    lines with a word that equal an earlier line, ``n_repeat_words`` words in
    three-word windows found more than once. A null or empty text has no words
    and fails the base rules; repeated rows are each measured; other columns
    are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = measure(part.column("text"))
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id")} | {k: pa.array(v) for k, v in found.items()})

    return keyed(docs).select("doc_id", "text").mapInArrow(run, SCHEMA)
