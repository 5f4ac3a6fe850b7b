"""Repeated lines or paragraphs across documents, by digests of normalised units.

Texts are cut into units at a separator, a unit is lower-cased and its white
space reduced to single blanks, and the digests of all units are grouped over
the whole table. The earliest unit of a group stays: the one in the document
with the smallest id, and the first of that document. All others are removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from quire.llm.tables import broadcast_if_small, read_table, stored
from quire.llm.text_arrays import slices

WORD = r"[^\x20\x09-\x0D]+"
BETWEEN_SENTENCES = r"(?<=[.!?])[\x20\x09]+"
KEPT = pa.list_(pa.struct([("unit", pa.int32()), ("start", pa.int64()), ("text", pa.string())]))
REMOVED = pa.list_(pa.struct([("unit", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("kept_in", pa.int64())]))


def cut_text(text: str, separator: str, homes: dict[tuple[int, int], int]) -> tuple[list[dict], list[dict]]:
    """The kept units and the removed spans of a text.

    `homes` gives the document that keeps a unit, by `(unit, 0)`, or a
    sentence of it, by `(unit, sentence)` with sentences counted from 1.
    """
    kept, removed, start = [], [], 0
    units_cut = {unit for unit, _ in homes}
    for unit, line in enumerate(text.split(separator)):
        span = lambda at, end, sentence: {"unit": unit, "start": at, "length": end - at, "kept_in": homes[unit, sentence]}
        if unit not in units_cut:
            kept.append({"unit": unit, "start": start, "text": line})
        elif (unit, 0) in homes:
            removed.append(span(start, start + len(line), 0))
        else:
            edges = [0, *(gap.end() for gap in re.finditer(BETWEEN_SENTENCES, line)), len(line)]
            pieces = list(enumerate(zip(edges, edges[1:]), 1))
            removed += [span(start + a, start + b, n) for n, (a, b) in pieces if (unit, n) in homes]
            stay = [(a, b) for n, (a, b) in pieces if (unit, n) not in homes]
            if stay:
                kept.append({"unit": unit, "start": start + stay[0][0], "text": "".join(line[a:b] for a, b in stay)})
        start += len(line) + len(separator)
    return kept, removed


def remove_repeated_units(docs: DataFrame, separator: str = "\n", min_words: int = 1, sentence_words: int | None = None) -> DataFrame:
    """Remove every unit of `docs(doc_id, text, ...)` that occurred before, keeping offsets.

    Units are what lies between separators (a line by default, a paragraph
    with two newlines). Units of fewer than `min_words` words always stay; by
    default these are only the blank ones. With `sentence_words`, sentences of
    at least that many words inside a longer unit count as units too, so that
    a passage is found whatever stands around it on its line.

    Adds `kept_units`, the rest in order as `(unit, start, text)`, and
    `removed`, the others as `(unit, start, length, kept_in)`: the unit's
    number from 0, the first character and the length in the given text, and
    the document that keeps it. A null or empty text has no units. Rows that
    repeat a doc_id with the same text lose the same units. Other input
    columns stay; an empty table gives an empty result.
    """
    docs = docs.drop("kept_units", "removed")
    cut = F.split(F.col("text"), "\\Q" + separator + "\\E", -1)
    units = docs.select("doc_id", F.posexplode(cut).alias("unit", "line"))
    if sentence_words is None:
        units = units.withColumn("sentence", F.lit(0))
    else:
        sentences = F.split("line", BETWEEN_SENTENCES, -1)
        sentences = F.when(F.size(sentences) > 1, F.concat(F.array("line"), sentences)).otherwise(F.array("line"))
        units = units.select("doc_id", "unit", F.posexplode(sentences).alias("sentence", "line"))
    plain = F.trim(F.regexp_replace(F.lower("line"), r"[\x20\x09-\x0D]+", " "))
    enough = F.when(F.col("sentence") == 0, min_words).otherwise(sentence_words)
    units = units.select("doc_id", "unit", "sentence", plain.alias("plain")).where(F.regexp_count("plain", F.lit(WORD)) >= enough)
    units = units.select("doc_id", "unit", "sentence", F.xxhash64("plain").alias("h1"), F.xxhash64(F.lit(1), "plain").alias("h2"))
    groups = units.groupBy("h1", "h2").agg(F.min(F.struct("doc_id", "unit", "sentence")).alias("first"), F.count("*").alias("n"))
    repeated = broadcast_if_small(stored(groups.where("n > 1").drop("n"), "repeated"))  # so a very frequent unit does not gather in one task
    # A unit and the one sentence in it do not repeat each other.
    elsewhere = (F.struct("doc_id", "unit") != F.struct("first.doc_id", "first.unit")) | ((F.col("first.sentence") > 0) & (F.col("sentence") != F.col("first.sentence")))
    again = units.join(repeated, ["h1", "h2"]).where(elsewhere)
    again = again.groupBy("doc_id").agg(F.collect_set(F.struct("unit", "sentence", F.col("first.doc_id").alias("kept_in"))).alias("_again"))

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = []
            for text, again in zip(batch["text"].to_pylist(), batch["_again"].to_pylist()):
                homes = {(a["unit"], a["sentence"]): a["kept_in"] for a in again or ()}
                found.append(([], []) if text is None else cut_text(text, separator, homes))
            kept, removed = zip(*found) if found else ((), ())
            rest = batch.drop_columns(["_again"])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(kept, KEPT), pa.array(removed, REMOVED)], [*rest.schema.names, "kept_units", "removed"])

    schema = StructType(list(docs.schema.fields)).add("kept_units", from_arrow_type(KEPT)).add("removed", from_arrow_type(REMOVED))
    return docs.join(again, "doc_id", "left").select(*docs.columns, "_again").mapInArrow(cut_out, schema)


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of `documents` without its repeated lines and long sentences: the rest of the text, and what was removed."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_units(docs, sentence_words=8).select(
        "doc_id",
        F.array_join("kept_units.text", "\n").alias("text"),
        F.size("removed").cast("long").alias("n_removed"),
        "removed",
    )
