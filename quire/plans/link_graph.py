"""The links between documents, and how well linked each document is."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import TITLE_END
from quire.operators.documents import parse_documents
from quire.plans.common import spread
from quire.sources.corpus import dump_records
from quire.workspace import stored

DAMPING = 0.85
CYCLE = 6  # steps after which walks on cycles of one, two, three or six links are back
ERROR = 1e-9


def page_links(records: DataFrame) -> DataFrame:
    """`source, target` of every link in `records(value)`, by document name, without repeats.

    A link is `[[target]]` or `[[target|label]]` anywhere after the title; it
    may lead to a name that no document has.
    """
    named = parse_documents(records)
    rest = F.substring("value", F.instr("value", TITLE_END) + 2, F.lit(2**31 - 1))
    links = F.regexp_extract_all(F.when(F.instr("value", TITLE_END) > 0, rest), F.lit(r"\[\[([^\[\]]*)\]\]"), 1)
    return named.select(F.col("doc_name").alias("source"), F.explode(links).alias("link")).select("source", F.lower(F.substring_index("link", "|", 1)).alias("target")).distinct()


def rank_pages(pages: DataFrame, links: DataFrame) -> DataFrame:
    """The share of time a random reader spends on each of `pages(doc_name)`: `doc_name, n_in, score`.

    The reader follows one of a page's links with probability `DAMPING`, else,
    or if it has none, goes to any page. `links(source, target)` are distinct
    and lie between pages.

    Pages without links send readers everywhere alike, as restarts do, so
    they only scale the scores: it suffices to solve y = 1 + DAMPING * A y and
    to divide by the sum. The unsettled part of y is passed along the links;
    after every `CYCLE` steps, what walks on short cycles will still add is
    taken as a geometric series, if that leaves less unsettled.
    """
    share = links.groupBy("source").agg((DAMPING / F.count("*")).alias("share"))
    links = stored(links.join(share, "source"), "links")
    state = stored(pages.select("doc_name", F.lit(0.0).alias("y"), F.lit(1.0).alias("r0")), "ranks")
    fade, unsettled = DAMPING**CYCLE, float("inf")
    while unsettled > ERROR * (1 - DAMPING):
        for step in range(CYCLE):
            sent = links.join(state.select(F.col("doc_name").alias("source"), F.col(f"r{step}").alias("r")), "source").where("r <> 0")
            came = sent.groupBy(F.col("target").alias("doc_name")).agg(F.sum(F.col("r") * F.col("share")).alias(f"r{step + 1}"))
            state = stored(state.join(came, "doc_name", "left").fillna(0.0, [f"r{step + 1}"]), "ranks")
        passed, last = sum((F.col(f"r{k}") for k in range(1, CYCLE)), F.col("r0")), F.col(f"r{CYCLE}")
        left = (last - fade * F.col("r0")) / (1 - fade)
        plain, ahead = state.agg(F.coalesce(F.sum(F.abs(last)), F.lit(0.0)), F.coalesce(F.sum(F.abs(left)), F.lit(0.0))).first()
        if ahead < plain:
            state = state.select("doc_name", (F.col("y") + passed / (1 - fade)).alias("y"), left.alias("r0"))
        else:
            state = state.select("doc_name", (F.col("y") + passed).alias("y"), last.alias("r0"))
        unsettled = min(plain, ahead)
    n_in = links.groupBy(F.col("target").alias("doc_name")).agg(F.count("*").alias("n_in"))
    total = state.agg(F.sum("y")).scalar()
    return state.join(n_in, "doc_name", "left").select("doc_name", F.coalesce("n_in", F.lit(0)).cast("bigint").alias("n_in"), (F.col("y") / total).alias("score"))


def link_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document name of the dump with the number of pages linking to it and its score."""
    records = spread(dump_records(spark, tables_dir).select("record_id", "value"))
    pages = stored(parse_documents(records).select("doc_name").distinct(), "pages")
    links = page_links(records).join(pages, F.col("target") == F.col("doc_name"), "left_semi")
    return rank_pages(pages, links)
