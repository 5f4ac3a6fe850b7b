"""Severity of toxic language by cumulative-link ordinal regression.

A text's features are the distinct words it holds and their first letters,
which carry over to inflected forms. Grades from 0 (harmless) up share one
weight for each feature; only the thresholds between grades differ:
P(grade > k) = sigmoid(score - threshold k). The model is fitted on a bounded
sample of labelled texts and applied to all rows as a table lookup.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quire.llm.tables import read_table
from quire.llm.text_arrays import SpanHashes, find_words, slices, text_bytes

N_FEATURES = 2**20
PREFIXES = (4, 6)  # bytes of a word's start that are features of their own
SELECTED = 4096  # features with a weight
LABELLED = 10_000  # labelled texts that the model is fitted on at most

_BETWEEN = np.zeros(256, bool)  # a word is a run of letters, digits and apostrophes
_BETWEEN[:0x80] = [not (chr(c).isalnum() or chr(c) == "'") for c in range(0x80)]


@dataclass
class OrdinalModel:
    """One weight for each feature and an ascending threshold below each grade but the first."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) for each score and each k."""
        with np.errstate(over="ignore"):
            return 1 / (1 + np.exp(self.thresholds - scores[:, None]))


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and feature number of every word and word start, repeats included."""
    data, offsets = text_bytes(texts)
    starts, ends, first = find_words(data, offsets, _BETWEEN)
    hashes = SpanHashes(data, fold_case=True)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    owners, features = [owner], [hashes.of(starts, ends)]
    for size in PREFIXES:
        long = ends - starts > size
        owners.append(owner[long])
        features.append(hashes.of(starts[long], starts[long] + size) + np.uint64(size))
    return np.concatenate(owners), (np.concatenate(features) % np.uint64(N_FEATURES)).astype(np.int64)


def select_features(owner: np.ndarray, feature: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """The features whose share of toxic texts differs most surely from the share of all texts."""
    n = np.bincount(feature, minlength=N_FEATURES)
    hits = np.bincount(feature, toxic[owner], minlength=N_FEATURES)
    rate = toxic.mean()
    surprise = (hits - n * rate) ** 2 / np.maximum(n * rate * (1 - rate), 1e-9)
    surprise[n < 3] = 0
    chosen = np.argsort(-surprise, kind="stable")[:SELECTED]
    return chosen[surprise[chosen] > 25]


def fit_ordinal(owner: np.ndarray, feature: np.ndarray, grades: np.ndarray, steps: int = 800, shrink: float = 1e-5) -> OrdinalModel:
    """Maximum likelihood of the cumulative-link model, by gradient steps of adapted size."""
    n, n_grades = len(grades), int(grades.max(initial=0)) + 1
    used, column = np.unique(feature, return_inverse=True)
    reached = np.array([(grades > k).mean() for k in range(n_grades - 1)])
    thresholds = -np.log(reached / (1 - reached))
    gaps = np.log(np.maximum(np.diff(thresholds), 1e-3))
    values = np.concatenate([np.zeros(len(used)), thresholds[:1], gaps])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1 if n_grades > 1 else 1):
        weights, free = values[: len(used)], values[len(used) :]
        edges = np.cumsum(np.concatenate([free[:1], np.exp(free[1:])]))
        scores = np.bincount(owner, weights[column], minlength=n)
        below = 1 / (1 + np.exp(np.clip(scores[:, None] - edges, -50, 50)))
        below = np.hstack([np.zeros((n, 1)), below, np.ones((n, 1))])
        low, high = below[np.arange(n), grades], below[np.arange(n), grades + 1]
        chance = np.maximum(high - low, 1e-12)
        slope = np.bincount(column, (high + low - 1)[owner], minlength=len(used))
        on_edges = np.zeros((n, n_grades + 1))
        on_edges[np.arange(n), grades + 1] += high * (1 - high) / chance
        on_edges[np.arange(n), grades] -= low * (1 - low) / chance
        on_edges = on_edges[:, 1:-1].sum(axis=0)
        on_free = np.concatenate([[on_edges.sum()], np.exp(free[1:]) * np.cumsum(on_edges[::-1])[::-1][1:]])
        gradient = np.concatenate([slope, on_free]) / n
        gradient[: len(used)] -= shrink * weights
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        values = values + 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(N_FEATURES, np.float32)
    weights[used] = values[: len(used)]
    free = values[len(used) :]
    return OrdinalModel(weights, np.cumsum(np.concatenate([free[:1], np.exp(free[1:])])) if n_grades > 1 else np.array([np.inf]))


def learn_severity(docs: DataFrame, labels: DataFrame) -> OrdinalModel:
    """Fit the model on `labels(doc_id, toxic)` of `docs(doc_id, text)`, at most `LABELLED` of them.

    The labels only say whether a text is toxic. Toxic texts are graded 1 to 3
    by how many of the selected features that are mostly toxic they hold, in
    thirds. Without both kinds of labels, every text is harmless.
    """
    asked = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("double").alias("toxic")).dropDuplicates(["doc_id"])
    asked = asked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            owner, feature = text_features(batch["text"])
            pairs = np.unique(owner * N_FEATURES + feature)
            bounds = np.searchsorted(pairs, np.arange(len(batch) + 1) * N_FEATURES)
            ids = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array((pairs % N_FEATURES).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch["toxic"], ids], ["toxic", "features"])

    found = docs.select("doc_id", "text").join(F.broadcast(asked), "doc_id").select("text", "toxic")  # of bounded size
    found = found.mapInArrow(features, "toxic double, features array<int>").toArrow().combine_chunks()
    toxic = found["toxic"].to_numpy() > 0
    harmless = OrdinalModel(np.zeros(N_FEATURES, np.float32), np.array([np.inf]))
    if not 0 < toxic.sum() < len(toxic):
        return harmless
    lists = found["features"].combine_chunks()
    feature = lists.flatten().to_numpy().astype(np.int64)
    owner = np.repeat(np.arange(len(toxic)), np.diff(lists.offsets.to_numpy()))
    chosen = np.isin(feature, select_features(owner, feature, toxic))
    owner, feature = owner[chosen], feature[chosen]
    if not len(feature):
        return harmless
    share = np.bincount(feature, toxic[owner], minlength=N_FEATURES) / np.maximum(np.bincount(feature, minlength=N_FEATURES), 1)
    marks = np.bincount(owner, share[feature] > 0.5, minlength=len(toxic))
    grades = np.where(toxic, 1 + np.searchsorted(np.quantile(marks[toxic], [1 / 3, 2 / 3]), marks), 0)
    _, grades = np.unique(grades, return_inverse=True)  # without gaps, if thirds coincide
    return fit_ordinal(owner, feature, grades)


def grade_toxicity(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """Add `severity` (expected grade) and `toxic` (a grade above 0 is likelier than not) to `docs`.

    A null or empty text has the features of none, so it counts as harmless.
    Repeated rows are graded alike. The input columns stay; columns that have
    these names are replaced. An empty table gives an empty result.
    """
    docs = docs.drop("severity", "toxic")
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value.weights
        for batch in slices(batches):
            owner, feature = text_features(batch["text"])
            counts = weights[feature] != 0
            pairs = np.unique(owner[counts] * N_FEATURES + feature[counts])
            scores = np.bincount(pairs // N_FEATURES, weights[pairs % N_FEATURES], minlength=len(batch))
            above = shared.value.above(scores)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(above.sum(axis=1)), pa.array(above[:, 0] > 0.5)], [*batch.schema.names, "severity", "toxic"]
            )

    schema = StructType(list(docs.schema.fields)).add("severity", "double").add("toxic", "boolean")
    return docs.mapInArrow(grade, schema)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of every text of `documents`, learned from `labels`; toxic ones are not kept."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = learn_severity(docs, read_table(spark, tables_dir, "labels"))
    return grade_toxicity(docs, model).select("doc_id", "severity", "toxic", (~F.col("toxic")).alias("kept"))
