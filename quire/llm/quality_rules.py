"""Quality rules: a learned decision list over plain statistics of a text.

Rules are conjunctions of thresholds such as `symbol_share > 0.4`. They are
found by sequential covering: a rule grows by the condition that gains most on
two thirds of the labelled texts, is pruned on the last third, and the texts
it covers are set aside before the next one. The list is applied as one
conditional expression over the statistics' columns.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.tables import read_table
from quire.llm.text_arrays import slices

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
LABELLED = 20_000  # labelled texts that rules are learned from at most
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MEASURES = {
    "n_words": F.col,
    "word_length": lambda _: F.col("word_chars") / F.greatest("n_words", F.lit(1)),
    "symbol_share": lambda _: F.col("n_symbols") / F.greatest("n_words", F.lit(1)),
    "dup_line_share": lambda _: F.col("n_dup_lines") / F.greatest("n_words", F.lit(1)),
    "repeat_share": lambda _: F.col("n_repeat_words") / F.greatest("n_words", F.lit(1)),
}


def count_text(text: str | None) -> tuple[int, int, int, int, int]:
    """The statistics `COUNTS` of one text.

    Words are runs without ASCII white space; `n_dup_lines` counts lines with a
    word that equal an earlier one, `n_repeat_words` the words in three-word
    windows that occur at least twice.
    """
    if not text:
        return 0, 0, 0, 0, 0
    words = text.encode().split()  # bytes split at ASCII white space only
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    windows = list(zip(words, words[1:], words[2:]))
    seen, covered = Counter(windows), 0
    if len(seen) < len(windows):
        end = 0
        for at, window in enumerate(windows):
            if seen[window] > 1:
                covered += at + 3 - max(at, end)
                end = at + 3
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        covered,
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """`doc_id` and the statistics `COUNTS` of every row of `docs(doc_id, text)`; a null text has none of each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            columns = np.array([count_text(text) for text in batch["text"].to_pylist()], np.int64).reshape(-1, len(COUNTS)).T
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, columns)], ["doc_id", *COUNTS])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS))


@dataclass(frozen=True)
class Condition:
    """`measure > threshold`, or `<=` if not `above`."""

    measure: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return (values[self.measure] > self.threshold) == self.above

    def column(self) -> Column:
        value = MEASURES[self.measure](self.measure)
        return value > self.threshold if self.above else value <= self.threshold


def _grow(values: dict[str, np.ndarray], bad: np.ndarray) -> list[Condition]:
    """Add the condition of the largest information gain until only bad texts are covered."""
    rule, covered = [], np.ones(len(bad), bool)
    while bad[covered].any() and not bad[covered].all() and len(rule) < 4:
        best, base = (1e-9, None), np.log2(bad[covered].mean())
        for measure, column in values.items():
            order = np.argsort(column[covered], kind="stable")
            sorted_values, hits = column[covered][order], np.cumsum(bad[covered][order])
            cuts = np.flatnonzero(sorted_values[1:] > sorted_values[:-1])
            n = np.arange(1, len(order) + 1)
            for above, p, total in ((False, hits[cuts], n[cuts]), (True, hits[-1] - hits[cuts], len(order) - n[cuts])):
                gain = p * (np.log2(np.maximum(p, 1e-9) / total) - base)
                if len(gain) and gain.max() > best[0]:
                    at = cuts[gain.argmax()]
                    best = gain.max(), Condition(measure, above, float((sorted_values[at] + sorted_values[at + 1]) / 2))
        if best[1] is None:
            break
        rule.append(best[1])
        covered &= best[1].holds(values)
    return rule


def _worth(rule: list[Condition], values: dict[str, np.ndarray], bad: np.ndarray) -> float:
    covered = np.logical_and.reduce([c.holds(values) for c in rule])
    return (2 * bad[covered].sum() - covered.sum()) / max(1, covered.sum()) if covered.any() else -1.0


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray, most: int = 20) -> list[list[Condition]]:
    """An ordered list of rules, each covering texts that are mostly `bad`; texts under no rule are good."""
    rules, left = [], np.ones(len(bad), bool)
    held_out = np.arange(len(bad)) % 3 == 2
    while len(rules) < most and (bad & left & ~held_out).any():
        parts = [({m: v[left & part] for m, v in values.items()}, bad[left & part]) for part in (~held_out, held_out)]
        rule = _grow(*parts[0])
        if not rule:
            break
        rule = max((rule[:n] for n in range(1, len(rule) + 1)), key=lambda r: _worth(r, *parts[1]))
        if _worth(rule, *parts[1]) <= 0.5:  # fewer than three in four are bad
            break
        rules.append(rule)
        left &= ~np.logical_and.reduce([c.holds(values) for c in rule])
    return rules


def rules_column(rules: list[list[Condition]]) -> Column:
    """The decision list as a conditional expression over the statistics: true for good texts."""
    if not rules:
        return F.lit(True)
    covered = [reduce(and_, (condition.column() for condition in rule)) for rule in rules]
    verdict = F.when(covered[0], False)
    for rule in covered[1:]:
        verdict = verdict.when(rule, False)
    return verdict.otherwise(True)


def rules_from_labels(docs: DataFrame, labels: DataFrame) -> list[list[Condition]]:
    """Learn rules from `labels(doc_id, quality)` of `docs(doc_id, text)`, at most `LABELLED` of them."""
    asked = labels.where("quality is not null").select("doc_id", "quality").dropDuplicates(["doc_id"])
    asked = asked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED)
    found = text_statistics(docs.join(F.broadcast(asked), "doc_id", "left_semi"))  # of bounded size
    measures = [make(name).cast("double").alias(name) for name, make in MEASURES.items()]
    table = found.join(F.broadcast(asked), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").select("quality", *measures).toPandas()
    return learn_rules({m: table[m].to_numpy() for m in MEASURES}, table["quality"].to_numpy() == 0)


def judge_quality(docs: DataFrame, rules: list[list[Condition]]) -> DataFrame:
    """Statistics of every row of `docs(doc_id, text)` with `base_failed` and `kept`.

    A text fails the base rule if it has fewer than 50 words, or more than
    half of its words stand in repeated windows; it is kept if it passes that
    and no learned rule covers it. Null and empty texts fail. Repeated rows are
    judged alike, other columns are ignored, and an empty table gives an empty
    result.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return text_statistics(docs).withColumn("base_failed", failed).withColumn("kept", ~failed & rules_column(rules))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every text of `documents` by rules learned from `labels`."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return judge_quality(docs, rules_from_labels(docs, read_table(spark, tables_dir, "labels")))
