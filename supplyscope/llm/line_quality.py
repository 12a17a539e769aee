"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its features describe its characters and words and
those of the lines next to it; the chain adds how well neighbouring labels go
together. Forward and backward passes give each line's probability of being
good, and a document's quality is their mean weighted by line length. In
training, a document's label holds for all its lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from supplyscope.llm.hashing import SpanHashes, mix, word_spans
from supplyscope.llm.rows import flat_bytes, keyed, slices
from supplyscope.llm.toxicity import labelled_sample

#: Labelled texts used for training at most; those with the smallest hashes of their ids.
TRAIN_ROWS = 6000
_STEPS, _RATE, _SHRINK = 200, 0.1, 1e-4

#: Character classes whose share of a line counts, as bytes.
CLASSES = {
    "upper": bytes(range(65, 91)),
    "digit": bytes(range(48, 58)),
    "symbol": b"#*$%&|<>{}[]\\/=+~^_@",
    "stop": b".!?",
    "shout": b"!",
    "beyond_ascii": bytes(range(128, 256)),
}
#: A share also counts as large from each of these values on.
STEPS = (0.02, 0.08, 0.2, 0.5)


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines (one row each), their lengths in bytes, and where each text's lines start.

    Every text has a line, an empty one too.
    """
    data, at = flat_bytes(texts)
    breaks = np.flatnonzero(data == 10)
    owner_of_break = np.searchsorted(at, breaks, side="right") - 1
    starts = np.concatenate((at[:-1], breaks + 1))
    owner = np.concatenate((np.arange(len(at) - 1), owner_of_break))
    order = np.lexsort((starts, owner))
    starts, owner = starts[order], owner[order]
    bounds = np.searchsorted(owner, np.arange(len(at)))
    stops = np.append(starts[1:] - 1, 0)
    stops[bounds[1:] - 1] = at[1:]
    length = stops - starts

    def share(flags: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return (total[last] - total[first]) / np.maximum(1, last - first)

    shares = []
    for members in CLASSES.values():
        table = np.zeros(256, bool)
        table[list(members)] = True
        shares.append(share(table[data], starts, stops))
    word_starts, word_stops, _ = word_spans(data, at)
    first, last = np.searchsorted(word_starts, starts), np.searchsorted(word_starts, stops)
    words = SpanHashes(data).of(word_starts, word_stops)
    text = np.searchsorted(at, word_starts, side="right") - 1
    keyed_words = mix(words + text.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    shares.append(share(np.append(False, keyed_words[1:] == keyed_words[:-1]), first, last))  # a word said twice in a row
    code = np.unique(keyed_words, return_inverse=True)[1]
    rare = np.bincount(code) == 1 if len(code) else np.empty(0, bool)
    shares.append(1 - share(rare[code], first, last))  # words that the text has elsewhere too
    table = np.stack(shares, axis=1)
    size = np.log1p(last - first)[:, None] / 5
    own = np.concatenate([table, *(table >= s for s in STEPS), size, size < 0.3, np.ones_like(size)], axis=1)

    before = np.zeros_like(table)
    after = np.zeros_like(table)
    inner = np.flatnonzero(np.append(False, owner[1:] == owner[:-1]))
    before[inner] = table[inner - 1]
    after[inner - 1] = table[inner]
    return np.concatenate([own, before, after], axis=1).astype(np.float32), length, bounds


def marginals(good: np.ndarray, together: float, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and of being labelled like the line before it in its text.

    ``good`` is a line's log-odds from its features, ``together`` the log-odds
    that a pair of equal labels gains. Texts advance side by side, longest first.
    """
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = bounds[:-1][order], sizes[order]
    most = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(most), side="left")
    forward, backward = np.empty(len(good)), np.zeros(len(good))

    def step(x: np.ndarray) -> np.ndarray:
        """Log-odds passed along one edge."""
        return np.logaddexp(x + together, 0) - np.logaddexp(x, together)

    for k in range(most):
        at = starts[: active[k]] + k
        forward[at] = good[at] + (step(forward[at - 1]) if k else 0)
    for k in range(most - 2, -1, -1):
        at = starts[: active[k + 1]] + k
        backward[at] = step(good[at + 1] + backward[at + 1])
    chance = 1 / (1 + np.exp(-np.clip(forward + backward, -50, 50)))
    like = np.zeros(len(good))
    later = np.ones(len(good), bool)
    later[bounds[:-1][np.diff(bounds) > 0]] = False
    at = np.flatnonzero(later)
    left, right = forward[at - 1], good[at] + backward[at]
    equal = np.logaddexp(left + right, 0) + together
    like[at] = 1 / (1 + np.exp(np.clip(np.logaddexp(left, right) - equal, -50, 50)))
    return chance, like


@dataclass(frozen=True)
class LineModel:
    """Feature weights and the gain of equal neighbouring labels."""

    weights: np.ndarray
    together: float

    def score(self, texts: pa.Array) -> np.ndarray:
        found, length, bounds = line_features(texts)
        chance = marginals(found @ self.weights, self.together, bounds)[0]
        weight = length + 1.0
        return np.add.reduceat(chance * weight, bounds[:-1]) / np.add.reduceat(weight, bounds[:-1])


def fit(found: np.ndarray, bounds: np.ndarray, label: np.ndarray) -> LineModel:
    """Maximum likelihood weights for texts whose lines all carry the text's 0/1 label.

    Each text counts once, however many lines it has. Without texts every score is one half.
    """
    weight = np.zeros(found.shape[1] + 1)
    n = len(label)
    if not n:
        return LineModel(weight[:-1], 0.0)
    sizes = np.diff(bounds)
    share = np.repeat(1 / (sizes * n), sizes)
    truth = np.repeat(label, sizes)
    pairs = np.append(False, np.repeat(np.arange(n), sizes)[1:] == np.repeat(np.arange(n), sizes)[:-1])
    drift, energy = np.zeros_like(weight), np.zeros_like(weight)
    for step in range(1, _STEPS + 1):
        chance, like = marginals(found @ weight[:-1], weight[-1], bounds)
        slope = np.append(((chance - truth) * share) @ found, ((like - 1) * share)[pairs].sum()) + _SHRINK * weight
        drift = 0.9 * drift + 0.1 * slope
        energy = 0.99 * energy + 0.01 * slope**2
        weight = weight - _RATE * drift / (1 - 0.9**step) / (np.sqrt(energy / (1 - 0.99**step)) + 1e-8)
    return LineModel(weight[:-1], float(weight[-1]))


def train(docs: DataFrame, labels: DataFrame, may_train: Column, rows: int = TRAIN_ROWS) -> LineModel:
    """Fit the field on texts of ``docs`` with a ``quality`` label; ``may_train`` is a condition on doc_id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found, _, bounds = line_features(part.column("text"))
            own = [found[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("label"), pa.array(np.diff(bounds)), pa.array(own, pa.binary())],
                ["doc_id", "label", "lines", "features"],
            )

    sample = labelled_sample(docs, labels, "quality", may_train, rows)
    found = sample.mapInArrow(run, "doc_id long, label int, lines long, features binary").dropDuplicates(["doc_id"]).toArrow()
    found = found.sort_by("doc_id")
    lines = found.column("lines").to_numpy()
    raw = np.frombuffer(b"".join(found.column("features").to_pylist()), np.float32)
    table = raw.reshape(-1, line_features(pa.array([""]))[0].shape[1])
    return fit(table, np.concatenate(([0], np.cumsum(lines))), found.column("label").to_numpy().astype(np.float64))


def score(docs: DataFrame, model: LineModel) -> DataFrame:
    """Per input row doc_id and score (0 to 1, higher: likelier good); a null text counts as one empty line."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(shared.value.score(part.column("text")))], ["doc_id", "score"]
            )

    return keyed(docs).select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
