"""Toxicity scores from a linear classifier over character n-grams.

A text's features are the distinct n-grams of its lower-cased bytes, hashed
into a fixed table. Each feature is scaled by its naive Bayes log-count ratio
(how much likelier it is in toxic than in other training texts), features
without a clear difference are left out, and a logistic regression is fitted
on the scaled ones. Training takes a bounded sample of labelled texts; every
text is scored in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from supplyscope.llm.hashing import SpanHashes, ascii_lower_bytes
from supplyscope.llm.rows import HASHED_BYTES, flat_bytes, keyed, slices
from supplyscope.session import materialize

#: Bytes in an n-gram: short ones hold the start of a word that takes many endings, long ones nearly whole words.
N_GRAMS = (5, 8)
#: The binary logarithm of the number of features.
TABLE_BITS = 21
#: Labelled texts used for training at most; those with the smallest hashes of their ids.
TRAIN_ROWS = 6000
#: Standard errors by which a feature's rate must differ between the classes.
MIN_DIFFERENCE = 5.0
#: Weight of all toxic training texts together against all others. Below 1, so that a text without telling features is clean.
TOXIC_SHARE = 0.75
#: Tasks that the sample is spread over at most, and counted features that a task sends at once.
SAMPLE_PARTS, _SENT_ROWS = 8, 1 << 16
_STEPS, _RATE, _SHRINK = 150, 0.05, 1e-3

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[list(b"\t\n\x0b\x0c\r.,;:!?\"'()-")] = 32


def features(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams per text as pairs of text number and feature, sorted.

    ``wanted`` is a table of flags that limits the features.
    """
    data, at = flat_bytes(texts)
    hashes = SpanHashes(_PLAIN[ascii_lower_bytes(data)])
    found = []
    for length in N_GRAMS:
        starts = np.arange(max(0, len(data) - length + 1))
        feature = (hashes.of(starts, starts + length) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
        if wanted is not None:
            starts = np.flatnonzero(wanted[feature])
            feature = feature[starts]
        text = np.searchsorted(at, starts, side="right") - 1
        inside = starts + length <= at[text + 1]
        found.append(text[inside] << TABLE_BITS | feature[inside])
    pairs = np.unique(np.concatenate(found))
    return pairs >> TABLE_BITS, pairs & ((1 << TABLE_BITS) - 1)


@dataclass(frozen=True)
class LinearModel:
    """Weight of each feature (ratio included) and the constant."""

    weights: np.ndarray
    constant: float

    def score(self, texts: pa.Array) -> np.ndarray:
        text, feature = features(texts, self.weights != 0)
        total = self.constant + np.bincount(text, self.weights[feature], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def constant_model(toxic: int, n: int) -> LinearModel:
    """The model for training texts of one class or none: every score is the smoothed rate."""
    rate = (toxic + 1) / (n + 2)
    return LinearModel(np.zeros(1 << TABLE_BITS, np.float32), float(np.log(rate / (1 - rate))))


def fit(found: list[np.ndarray], label: np.ndarray, columns: np.ndarray, ratio: np.ndarray) -> LinearModel:
    """Train on the telling features of each text and the texts' 0/1 labels, which have both classes.

    ``columns`` has all telling features in order, ``ratio`` their log-count ratios.
    """
    n, toxic = len(label), int(label.sum())
    text = np.repeat(np.arange(n), [len(own) for own in found])
    column = np.searchsorted(columns, np.concatenate(found))
    value = ratio[column]

    # logistic regression by gradient descent with momentum and a step size per weight
    weight = np.zeros(len(columns) + 1)
    heavier = max(1.0, TOXIC_SHARE * (n - toxic) / toxic)
    counts = np.where(label > 0, heavier, 1.0)
    counts /= counts.sum()
    weight[-1] = np.log(heavier * toxic / (n - toxic))
    drift, energy = np.zeros_like(weight), np.zeros_like(weight)
    for step in range(1, _STEPS + 1):
        total = np.bincount(text, value * weight[column], minlength=n) + weight[-1]
        error = (1 / (1 + np.exp(-np.clip(total, -50, 50))) - label) * counts
        slope = np.append(np.bincount(column, value * error[text], minlength=len(columns)), error.sum())
        slope[:-1] += _SHRINK * weight[:-1]
        drift = 0.9 * drift + 0.1 * slope
        energy = 0.99 * energy + 0.01 * slope**2
        weight -= _RATE * drift / (1 - 0.9**step) / (np.sqrt(energy / (1 - 0.99**step)) + 1e-8)
    table = np.zeros(1 << TABLE_BITS, np.float32)
    table[columns] = ratio * weight[:-1]
    return LinearModel(table, float(weight[-1]))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, may_train: Column, rows: int) -> DataFrame:
    """Texts with their label (doc_id, text, label): at most ``rows`` ids, chosen by hash among those that may train.

    Rows with a null id or label don't count; an id labelled several times has its largest label.
    """
    known = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & may_train)
        .groupBy("doc_id")
        .agg((F.max(label) > 0).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    return keyed(docs).select("doc_id", "text").join(F.broadcast(known), "doc_id")  # at most ``rows`` small rows


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of each class hold each feature."""
    counts = np.zeros((2, 1 << TABLE_BITS), np.int32)
    for part in slices(batches, most=HASHED_BYTES):
        text, feature = features(part.column("text"))
        label = part.column("label").to_numpy()[text]
        for value in (0, 1):
            counts[value] += np.bincount(feature[label == value], minlength=counts.shape[1]).astype(np.int32)
    used = np.flatnonzero(counts.any(axis=0))
    for some in np.split(used, range(_SENT_ROWS, len(used), _SENT_ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), *map(pa.array, counts[:, some])], ["feature", "neg", "pos"])


def telling_features(sample: DataFrame, toxic: int, n: int) -> DataFrame:
    """Features whose rates differ clearly between the classes, with the texts of each that hold them: feature, neg, pos.

    ``sample`` has text and label, ``toxic`` of its ``n`` texts are labelled 1.
    """
    counted = sample.select("text", "label").mapInArrow(_count_features, "feature int, neg int, pos int")
    counted = counted.groupBy("feature").agg(F.sum("neg").alias("neg"), F.sum("pos").alias("pos"))
    spread = F.sqrt((F.col("pos") + F.col("neg") + 1) / n * (1 / toxic + 1 / (n - toxic)))
    return counted.where(F.abs(F.col("pos") / toxic - F.col("neg") / (n - toxic)) > MIN_DIFFERENCE * spread)


def train(docs: DataFrame, labels: DataFrame, may_train: Column, rows: int = TRAIN_ROWS) -> LinearModel:
    """Fit the classifier on texts of ``docs`` with a ``toxic`` label; ``may_train`` is a condition on doc_id.

    Tasks count the features and choose the telling ones, so that only these are gathered for the fit.
    """
    # repeated documents count once, so the sample is as bounded as its ids
    sample = labelled_sample(docs, labels, "toxic", may_train, rows).dropDuplicates(["doc_id"])
    sample = materialize(sample.coalesce(SAMPLE_PARTS), "toxicity_sample")
    n, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < toxic < n:
        return constant_model(toxic, n)
    telling = telling_features(sample, toxic, n).toArrow().sort_by("feature")
    columns, neg, pos = (telling.column(c).to_numpy() for c in ("feature", "neg", "pos"))
    ratio = np.log((pos + 1) / (toxic + 2)) - np.log((neg + 1) / (n - toxic + 2))
    wanted = np.zeros(1 << TABLE_BITS, bool)
    wanted[columns] = True
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, most=HASHED_BYTES):
            text, feature = features(part.column("text"), shared.value)
            own = np.split(feature.astype("<i4"), np.searchsorted(text, np.arange(1, part.num_rows)))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("label"), pa.array([f.tobytes() for f in own], pa.binary())],
                ["doc_id", "label", "features"],
            )

    found = sample.mapInArrow(run, "doc_id long, label int, features binary").toArrow().sort_by("doc_id")
    own = [np.frombuffer(f.as_buffer(), "<i4") for f in found.column("features")]
    return fit(own, found.column("label").to_numpy(), columns, ratio)


def score(docs: DataFrame, model: LinearModel, name: str = "score") -> DataFrame:
    """``docs`` with the column ``name`` (0 to 1, higher: likelier toxic), which replaces one of that name.

    Null and empty texts have no n-grams and get the score of the constant alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        parts = [shared.value.score(part.column("text")) for part in slices(iter([batch]), most=HASHED_BYTES)]
        return pa.array(np.concatenate(parts) if parts else np.empty(0))

    return docs.withColumn(name, F.arrow_udf(run, DoubleType())(F.col("text").cast("string")))
