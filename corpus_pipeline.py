"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes `(spark, docs, tables_dir)`, works on all rows its
predecessor kept and returns a DataFrame; all but the last return the columns
`doc_id, text, lang, source, n_chars`. `run` writes every stage's result as
Parquet to the session's shared folder and reads it back for the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.mixing import mix_sources
from quire.llm.near_duplicates import near_duplicates
from quire.llm.packing import pack
from quire.llm.repeated_substrings import remove_repeats
from quire.llm.tables import read_table, stored
from quire.llm.toxicity import grade_toxicity, learn_severity

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents graded as toxic by a model learned from `labels`.

    Null and empty texts are harmless and stay; repeated rows are graded alike.
    """
    docs = docs.select(COLUMNS)
    model = learn_severity(docs, read_table(spark, tables_dir, "labels"))
    return grade_toxicity(docs, model).where("not toxic").select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates (five-word shingles, similarity 0.8).

    Of rows that repeat both doc_id and text, one stays. Rows without a doc_id
    are compared with no other and all stay.
    """
    docs = docs.select(COLUMNS)
    named = docs.where("doc_id is not null")
    kept = near_duplicates(named).where("kept").select("doc_id").distinct()
    single = named.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return single.unionByName(docs.where("doc_id is null"))


def cut_repeated_substrings(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut strings of 50 bytes or more that a document with a smaller id holds too.

    Only whole characters go: one that a cut would split stays. Documents of
    which nothing is left are dropped. Rows without a doc_id stay whole.
    """
    docs = docs.select(COLUMNS)
    cut = remove_repeats(docs.where("doc_id is not null"), 50, whole_characters=True)
    text = F.when(F.size("removed") == 0, F.col("text")).otherwise(F.col("kept_bytes").cast("string"))
    rest = cut.withColumn("text", text).where((F.size("removed") == 0) | (F.length("text") > 0))
    rest = rest.select(COLUMNS).unionByName(docs.where("doc_id is null"))
    return rest.withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights.

    A null source is a source of its own. Null and empty texts have no words,
    so whether they stay does not matter to the mix; repeated rows count as
    documents of their own.
    """
    copies = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return mix_sources(docs.select(COLUMNS)).where("copies > 0").withColumn("copy", copies).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 token ids, returned piece by piece.

    A null or empty text is its end id alone; repeated rows are packed as often as they occur.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(docs, tokenizer, end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated substrings", cut_repeated_substrings),
    ("source mixing", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to `documents` and return the packed pieces with their token ids."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
