"""Mixing sources to target weights by systematic sampling.

A source that should give `t` words and has `s` takes each of its documents
t / s times on average. The documents' expected copies are summed up in order
of their sizes, one offset is added, and a document is emitted once for each
integer that its own stretch of the running sum crosses. So the number of
copies of any stretch of documents is off by less than one, and as neighbours
are alike in size, the words taken come close to the target. What is left is
mostly a matter of which of the few longest documents are hit. So each source
tries evenly spaced offsets, and expected copies a little below and above the
plain ratio, and uses the pair that comes closest to its target; the counts of
documents by size are enough to tell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quire.llm.tables import ranked_within, read_table, stored

WORD = r"[^\x20\x09-\x0D]+"
MOST_COPIES = 3
OFFSETS = [k / 8 for k in range(8)]
SCALES = [1 + k / 50 for k in range(-4, 5)]


def share_out(sizes: list[int], weights: list[float], most: float = MOST_COPIES) -> list[float]:
    """Split the sum of `sizes` by `weights`, no share above `most` times its size.

    What a capped share leaves is split again by weight among the others.
    """
    shares, open_shares, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_shares:
        total = sum(weights[i] for i in open_shares)
        over = {i for i in open_shares if left * weights[i] / total > most * sizes[i]}
        for i in over or open_shares:
            shares[i] = float(most * sizes[i]) if over else left * weights[i] / total
        left -= sum(shares[i] for i in over)
        open_shares = open_shares - over if over else set()
    return shares


def _crossings(first, count, offset):
    """Integers crossed by the running sum over `count` documents after the first `first` ones."""
    return (F.floor((first + count) * F.col("_rate") + offset) - F.floor(first * F.col("_rate") + offset)).cast("long")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """How often a mix takes each row of `docs(doc_id, text, source, ...)`.

    Sources in code-point order, null last, weigh `weights` in turn, and the
    mix has as many words as all documents together. Adds `size` (words of the
    text, 0 for null), `source_size`, `target` (words wanted from the source)
    and `copies` (0 to `MOST_COPIES`) to the input columns; a column that
    has one of these names is replaced. The result depends on nothing but the
    rows, so reruns agree. Repeated rows are sampled one by one. An empty
    table gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.drop("source_size", "target", "copies")
    sized = docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
    cells = stored(sized.groupBy("source", "size").agg(F.count("*").alias("n")), "sizes")
    totals = cells.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("size")).collect()  # one row a source
    totals = sorted(totals, key=lambda r: (r.source is None, (r.source or "").encode()))
    sizes = [r["size"] for r in totals]
    targets = share_out(sizes, [float(weights[i % len(weights)]) for i in range(len(sizes))])
    rows = [(r.source, n, t, t / n if n else 0.0) for r, n, t in zip(totals, sizes, targets)]
    plan = spark.createDataFrame(rows, "_source string, source_size long, target double, _rate double")
    of_source = F.col("source").eqNullSafe(F.col("_source"))

    before = Window.partitionBy("source").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    trials = cells.withColumn("first", F.coalesce(F.sum("n").over(before), F.lit(0))).join(plan, of_source)
    settings = F.array(*[F.struct(F.lit(o).alias("offset"), F.lit(k).alias("scale")) for k in SCALES for o in OFFSETS])
    trials = trials.withColumn("_try", F.explode(settings)).withColumn("_offset", F.col("_try.offset"))
    trials = trials.withColumn("_rate", F.least(F.col("_rate") * F.col("_try.scale"), F.lit(float(MOST_COPIES))))
    words = F.sum(F.col("size") * _crossings(F.col("first"), F.col("n"), F.col("_offset")))
    trials = trials.groupBy("_source", "source_size", "target", "_rate", "_offset").agg(F.abs(words - F.col("target")).alias("miss"))
    chosen = trials.groupBy("_source", "source_size", "target").agg(F.min(F.struct("miss", "_offset", "_rate")).alias("_best"))
    chosen = chosen.select("_source", "source_size", "target", "_best._offset", "_best._rate")

    ranked = ranked_within(sized, ["source"], ["doc_id"], "_rank", spread_over=["size"])
    joined = ranked.join(F.broadcast(chosen), of_source, "left")  # one row a source, as the plan
    return joined.withColumn("copies", _crossings(F.col("_rank"), F.lit(1), F.col("_offset"))).drop("_rank", "_source", "_rate", "_offset")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that a mix of the sources of `documents`, weighed 1, 2, 3 in turn, takes from each document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", taken)
