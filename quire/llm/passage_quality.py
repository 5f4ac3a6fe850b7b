"""Text quality by attention-based multiple-instance learning.

Only whole texts are labelled, though a flaw may fill one passage of many. So
a text is a bag of passages: each is encoded, a gated attention network gives
the passages weights that sum to one, and the text's score comes from the
weighted sum of its passages' codes. All parts are learned together from the
labels of the texts.

A passage is described by how often kinds of characters follow each other and
by how much it repeats itself and the text before it. A text has at most
`PASSAGES` passages, longer ones in a longer text, so all of it is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quire.llm.tables import read_table
from quire.llm.text_arrays import SpanHashes, find_words, mix, slices, text_bytes

LABELLED = 6000  # labelled texts that the model is fitted on at most
PASSAGES = 32  # of a text at most
WORDS = 64  # of a passage, in texts of up to PASSAGES of them

_KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r\v\f", "\n", ".,;:", "!?", "'\"()-", "#*$%&|<>", "/\\_=+~^@[]{}`"]
_KIND = np.full(256, len(_KINDS), np.int64)  # the rest: letters outside ASCII, control characters
for _number, _characters in enumerate(_KINDS):
    _KIND[list(_characters.encode())] = _number
N_KINDS = len(_KINDS) + 1
N_FEATURES = N_KINDS**2 + 4


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and the bounds of each text's passages.

    A text without words is one passage without features.
    """
    data, offsets = text_bytes(texts)
    starts, ends, first = find_words(data, offsets)
    n_words = np.diff(first)
    size = np.maximum(WORDS, -(-n_words // PASSAGES))
    counts = np.maximum(-(-n_words // size), 1)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    features = np.zeros((bounds[-1], N_FEATURES), np.float32)
    if not len(starts):
        return features, bounds
    text_of = np.repeat(np.arange(len(n_words)), n_words)
    passage = bounds[text_of] + (np.arange(len(starts)) - first[text_of]) // size[text_of]
    n_in = np.bincount(passage, minlength=len(features))

    # Every byte from a word's start to the next one's, paired with the byte after it in the same text.
    sizes = np.minimum(np.append(starts[1:], len(data)), offsets[1:][text_of] - 1) - starts
    at = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
    kinds = _KIND[data]
    pairs = np.repeat(passage, sizes) * N_KINDS**2 + kinds[at] * N_KINDS + kinds[at + 1]
    pairs = np.bincount(pairs, minlength=len(features) * N_KINDS**2).reshape(len(features), -1)
    features[:, :-4] = np.sqrt(pairs / np.maximum(pairs.sum(axis=1), 1)[:, None])

    words = SpanHashes(data, fold_case=True).of(starts, ends)
    threes = words.copy()
    threes[2:] = mix(words[2:] + np.uint64(3) * words[1:-1] + np.uint64(5) * words[:-2])
    share = lambda marked: np.bincount(passage, marked, minlength=len(features)) / np.maximum(n_in, 1)
    for column, (owner, units) in enumerate([(passage, words), (text_of, threes)]):
        new = np.zeros(len(words), bool)
        new[np.unique(mix(units + mix(owner.astype(np.uint64))), return_index=True)[1]] = True
        features[:, column - 4] = share(~new)
    features[:, -2] = np.log1p(n_in) / 4
    features[:, -1] = share(ends - starts) / 16
    return features, bounds


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Passage encoder, gated attention and scorer, with their gradients."""

    def __init__(self, n_features: int, width: int = 24, attention: int = 12):
        random = np.random.default_rng(11)
        matrix = lambda *shape: random.standard_normal(shape) / np.sqrt(shape[0])
        self.centre, self.spread = np.zeros(n_features), np.ones(n_features)
        self.parts = {
            "encode": matrix(n_features, width), "shift": np.zeros(width),
            "look": matrix(width, attention), "gate": matrix(width, attention), "attend": matrix(attention),
            "score": matrix(width), "bias": np.zeros(1),
        }

    def _forward(self, features: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
        p, starts, sizes = self.parts, bounds[:-1], np.diff(bounds)
        x = (features - self.centre) / self.spread
        codes = np.tanh(x @ p["encode"] + p["shift"])
        look, gate = np.tanh(codes @ p["look"]), _sigmoid(codes @ p["gate"])
        energy = (look * gate) @ p["attend"]
        energy = np.exp(energy - np.repeat(np.maximum.reduceat(energy, starts), sizes))
        weights = energy / np.repeat(np.add.reduceat(energy, starts), sizes)
        bags = np.add.reduceat(weights[:, None] * codes, starts)
        return {"x": x, "codes": codes, "look": look, "gate": gate, "weights": weights, "bags": bags, "scores": _sigmoid(bags @ p["score"] + p["bias"])}

    def scores(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The probability that each text is good."""
        return self._forward(features, bounds)["scores"] if len(bounds) > 1 else np.zeros(0)

    def attention(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The weight of every passage in its text."""
        return self._forward(features, bounds)["weights"]

    def gradients(self, features: np.ndarray, bounds: np.ndarray, good: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss over the texts."""
        p, f, sizes = self.parts, self._forward(features, bounds), np.diff(bounds)
        error = (f["scores"] - good) / len(good)
        on_bag = np.repeat(error, sizes)[:, None] * p["score"]
        on_weight = (on_bag * f["codes"]).sum(axis=1)
        on_energy = f["weights"] * (on_weight - np.repeat(np.add.reduceat(f["weights"] * on_weight, bounds[:-1]), sizes))
        on_look = on_energy[:, None] * p["attend"] * f["gate"] * (1 - f["look"] ** 2)
        on_gate = on_energy[:, None] * p["attend"] * f["look"] * f["gate"] * (1 - f["gate"])
        on_codes = f["weights"][:, None] * on_bag + on_look @ p["look"].T + on_gate @ p["gate"].T
        on_codes *= 1 - f["codes"] ** 2
        return {
            "encode": f["x"].T @ on_codes, "shift": on_codes.sum(axis=0),
            "look": f["codes"].T @ on_look, "gate": f["codes"].T @ on_gate, "attend": (f["look"] * f["gate"]).T @ on_energy,
            "score": f["bags"].T @ error, "bias": error.sum(keepdims=True),
        }

    def fit(self, features: np.ndarray, bounds: np.ndarray, good: np.ndarray, steps: int = 600, batch: int = 256, shrink: float = 1e-3) -> AttentionModel:
        """Adam over random batches of texts."""
        self.centre, self.spread = features.mean(axis=0), features.std(axis=0) + 0.02
        mean, square = ({name: np.zeros_like(part) for name, part in self.parts.items()} for _ in range(2))
        random = np.random.default_rng(12)
        for step in range(1, steps + 1):
            chosen = random.choice(len(good), min(batch, len(good)), replace=False)
            sizes = np.diff(bounds)[chosen]
            edges = np.concatenate([[0], np.cumsum(sizes)])
            rows = np.arange(edges[-1]) + np.repeat(bounds[chosen] - edges[:-1], sizes)
            for name, slope in self.gradients(features[rows], edges, good[chosen]).items():
                slope = slope + shrink * self.parts[name] * (name != "bias")
                mean[name] = 0.9 * mean[name] + 0.1 * slope
                square[name] = 0.99 * square[name] + 0.01 * slope**2
                move = mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
                self.parts[name] = self.parts[name] - 0.01 * (1 - step / (steps + 1)) * move
        return self


def learn_quality(docs: DataFrame, labels: DataFrame) -> AttentionModel:
    """Fit a model on `labels(doc_id, quality)` of `docs(doc_id, text)`, at most `LABELLED` of them.

    `quality` is 1 for good texts and 0 for others; null labels are ignored.
    Without both kinds of labels, every text gets the same score.
    """
    asked = labels.where("quality is not null").select("doc_id", F.col("quality").cast("double").alias("quality")).dropDuplicates(["doc_id"])
    asked = asked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            features, bounds = passages(batch["text"])
            lists = pa.ListArray.from_arrays(pa.array((bounds * N_FEATURES).astype(np.int32)), pa.array(features.ravel()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["quality"], lists], ["doc_id", "quality", "features"])

    found = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(asked), "doc_id")  # of bounded size
    found = found.mapInArrow(describe, "doc_id long, quality double, features array<float>").toArrow().combine_chunks()
    found = found.take(pa.array(np.argsort(found["doc_id"].to_numpy(), kind="stable")))
    good, model = found["quality"].to_numpy(), AttentionModel(N_FEATURES)
    if not 0 < good.sum() < len(good):
        model.parts["score"][:] = 0
        return model
    lists = found["features"].combine_chunks()
    bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())]) // N_FEATURES
    return model.fit(lists.flatten().to_numpy().reshape(-1, N_FEATURES), bounds, good)


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Add `score`, from 0 to 1 and higher for better texts, to `docs`, in place of a column of that name.

    Null and empty texts are scored as one passage without words. Repeated
    rows are scored alike. Other columns stay; an empty table gives an empty
    result.
    """
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.append_column("score", pa.array(shared.value.scores(*passages(batch["text"])), pa.float64()))

    return docs.mapInArrow(score, StructType(list(docs.schema.fields)).add("score", "double"))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every text of `documents`, learning only from labels whose doc_id has a crc32 not divisible by 5."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = learn_quality(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
