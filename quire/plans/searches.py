"""Searches of the index by whole texts: best matches by BM25, and records that hold a phrase.

Both search for every document name at once. Texts that come down to the same
terms are searched once. Nothing is joined on a frequent term alone, so the
work does not grow with the square of the records that hold it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.functions.porter import porter_stem
from quire.operators.documents import analyse_text, doc_lengths
from quire.operators.postings import term_frequencies, term_vector
from quire.plans.common import analysed_dump
from quire.plans.sql_text import fragment, with_ctes
from quire.sources.corpus import stop_list
from quire.workspace import stored

SATURATION, LENGTH_SHARE = 1.2, 0.75  # the usual BM25 parameters k1 and b
HEAD = 32  # records that a search has found, at least, before it asks whether its other terms can add better ones
LISTED = 32_768  # records in a block that is searched as a whole
SEARCHING = 65_536  # searches that go through a block together
_ROUNDED = 2e-6  # scores this close may be equal once rounded


def posting_weights(docs: DataFrame) -> DataFrame:
    """The index for ranked searches: `term, record_id, weight` of analysed `docs(record_id, kept, doc_length)`.

    `weight` is the part of the BM25 score that does not depend on the term's
    rarity, from 0 to 1 + `SATURATION`.
    """
    mean = docs.agg(F.avg("doc_length")).scalar()
    relative = (1 - LENGTH_SHARE) + LENGTH_SHARE * F.col("doc_length") / mean
    weight = F.col("tf") * (1 + SATURATION) / (F.col("tf") + SATURATION * relative)
    return term_frequencies(docs, ["record_id", "doc_length"]).select("term", "record_id", weight.alias("weight"))


def best_of_block(postings: pa.Table, searches: pa.Table, k: int) -> pa.Table:
    """The `k` best records of a block for each search: `search, record_id, score`.

    `postings(term, record_id, part)` holds what each term adds to the score of
    the block's records, `searches(search, terms)` the terms of each search.

    A search adds up its terms' lists, those with the highest parts first. Once
    the lists left cannot lift a new record among the `k` best, they are only
    looked up for the records found so far.
    """
    records, column = np.unique(postings["record_id"].to_numpy(), return_inverse=True)
    terms, parts = postings["term"].to_numpy(), postings["part"].to_numpy()
    order = np.lexsort((column, terms))
    column, parts = column[order], parts[order]
    terms, starts = np.unique(terms[order], return_index=True)
    ends = np.append(starts[1:], len(column))
    highest = np.maximum.reduceat(parts, starts) if len(terms) else parts
    scores, hits = np.zeros(len(records)), [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    asked = searches["terms"].combine_chunks()
    bounds, asked = asked.offsets.to_numpy(), asked.values.to_numpy()
    places = np.searchsorted(terms, asked)
    known = np.append(terms, 0)[places] == asked if len(terms) else np.zeros(len(asked), bool)
    for search, begin, end in zip(searches["search"].to_numpy(), bounds, bounds[1:]):
        lists = places[begin:end][known[begin:end]]
        lists = lists[np.argsort(-highest[lists], kind="stable")]
        left = np.cumsum(highest[lists][::-1])[::-1]
        found, complete = np.zeros(0, np.int64), False
        for place, most in zip(lists, left):
            listed, added = column[starts[place] : ends[place]], parts[starts[place] : ends[place]]
            if not complete and len(found) >= max(HEAD, k):
                complete = most < np.partition(scores[found], -k)[-k] - _ROUNDED
            if complete and len(found) < len(listed):
                at = np.minimum(np.searchsorted(listed, found), len(listed) - 1)
                scores[found] += np.where(listed[at] == found, added[at], 0)
            else:
                new = listed[scores[listed] == 0]
                scores[listed] += added
                found = np.concatenate([found, new])
        rounded = np.round(scores[found], 6)
        scores[found] = 0
        best = np.flatnonzero(rounded >= np.partition(rounded, -k)[-k]) if len(found) > k else np.arange(len(found))
        best = best[np.lexsort((found[best], -rounded[best]))[:k]]
        hits.append((np.full(len(best), search), records[found[best]], rounded[best]))
    return pa.table([np.concatenate(values) for values in zip(*hits)], ["search", "record_id", "score"])


def best_matches(weights: DataFrame, texts: DataFrame, n_records: int, k: int = 10) -> DataFrame:
    """The `k` records that match each of `texts(query, terms)` best: `query, rank, record_id, score`.

    `weights` is a stored table of `posting_weights`, `terms` the distinct
    terms of a text. Scores are rounded to 6 decimals, ties go to the smaller
    record_id.

    Records are dealt into blocks of bounded size. Every search goes through
    each block and adds up its scores there, so that only its `k` best records
    of a block are shuffled, however many hold its terms.
    """
    texts = texts.withColumn("bag", F.array_join("terms", " "))
    bags = stored(texts.select("bag", "terms").distinct().withColumn("search", F.monotonically_increasing_id()), "searches")
    rarity = F.log(1 + (n_records - F.col("n") + 0.5) / (F.col("n") + 0.5))
    asked = bags.select(F.explode("terms").alias("term")).distinct()
    terms = weights.groupBy("term").agg(F.count("*").alias("n")).join(asked, "term").select("term", rarity.alias("rarity"))

    n_blocks, n_shares = -(-n_records // LISTED) or 1, -(-bags.count() // SEARCHING) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    share = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    postings = weights.join(terms, "term").select(
        share("record_id", n_blocks).alias("block"), every(n_shares).alias("share"),
        F.xxhash64("term").alias("term"), "record_id", (F.col("rarity") * F.col("weight")).alias("part"),
    )
    searches = bags.select(every(n_blocks).alias("block"), share("search", n_shares).alias("share"), "search", F.transform("terms", lambda t: F.xxhash64(t)).alias("terms"))
    blocks = postings.groupBy("block", "share").cogroup(searches.groupBy("block", "share"))
    hits = blocks.applyInArrow(lambda a, b: best_of_block(a, b, k), "search long, record_id long, score double")
    hits = hits.withColumn("rank", F.row_number().over(Window.partitionBy("search").orderBy(F.desc("score"), "record_id")))
    hits = hits.where(F.col("rank") <= k).join(bags.select("search", "bag"), "search")
    return texts.select("query", "bag").join(hits, "bag").select("query", "rank", "record_id", "score")


def token_positions(docs: DataFrame) -> DataFrame:
    """The index for phrases: `record_id, position, term, next_term` of every kept token of `docs(record_id, kept)`."""
    terms = docs.select("record_id", F.transform("kept", porter_stem).alias("terms"))
    following = F.concat(F.slice("terms", 2, F.greatest(F.size("terms"), F.lit(1))), F.array(F.lit(None).cast("string")))
    pairs = terms.select("record_id", F.posexplode(F.arrays_zip("terms", following.alias("following"))).alias("position", "pair"))
    return pairs.select("record_id", "position", F.col("pair.terms").alias("term"), F.col("pair.following").alias("next_term"))


def phrase_matches(positions: DataFrame, texts: DataFrame) -> DataFrame:
    """The records that hold each of `texts(query, terms)` as a phrase: `query, record_id, n_matches`.

    `positions` is a stored table of `token_positions`, `terms` the terms of a
    text in order, repeats kept. A phrase is looked up by the rarest pair of
    neighbours in it, and its other pairs are then checked at their places.
    """
    texts = texts.where(F.size("terms") > 0).withColumn("phrase", F.array_join("terms", " "))
    phrases = stored(texts.select("phrase", "terms").distinct(), "phrases")

    words = phrases.where(F.size("terms") == 1).select("phrase", F.col("terms")[0].alias("term"))
    counts = positions.groupBy("term", "record_id").agg(F.count("*").alias("n_matches"))
    single = counts.join(words, "term").select("phrase", "record_id", "n_matches")

    at = F.explode(F.sequence(F.lit(0), F.size("terms") - 2)).alias("at")
    pairs = phrases.where(F.size("terms") > 1).select("phrase", "terms", at)
    pairs = pairs.select("phrase", "at", F.get("terms", F.col("at")).alias("term"), F.get("terms", F.col("at") + 1).alias("next_term"))
    known = positions.where("next_term is not null").groupBy("term", "next_term").agg(F.count("*").alias("n"))
    pairs = pairs.join(known, ["term", "next_term"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    rarest = F.row_number().over(Window.partitionBy("phrase").orderBy("n", "at")) == 1
    pairs = stored(pairs.withColumn("leads", rarest).withColumn("others", F.count("*").over(Window.partitionBy("phrase")) - 1), "pairs")
    found = pairs.where("leads and n > 0").join(positions, ["term", "next_term"])
    found = found.select("phrase", "others", "record_id", (F.col("position") - F.col("at")).alias("start"))
    checks = found.where("others > 0").join(pairs.where("not leads"), "phrase").withColumn("position", F.col("start") + F.col("at"))
    checks = checks.select("phrase", found["others"], "record_id", "start", "position", "term", "next_term")
    whole = checks.join(positions, ["record_id", "position", "term", "next_term"]).groupBy("phrase", "others", "record_id", "start").count()
    starts = found.where("others = 0").select("phrase", "record_id").unionByName(whole.where("count = others").select("phrase", "record_id"))
    longer = starts.groupBy("phrase", "record_id").agg(F.count("*").alias("n_matches"))
    return texts.select("query", "phrase").join(single.unionByName(longer), "phrase").select("query", "record_id", "n_matches")


def _name_searches(spark: SparkSession, tables_dir: str, docs: DataFrame) -> DataFrame:
    """Every document name as a search text, with its kept tokens."""
    return analyse_text(docs.select(F.col("doc_name").alias("query")).distinct(), stop_list(spark, tables_dir), "query")


def search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document name, the ten records whose text matches it best."""
    docs = doc_lengths(analysed_dump(spark, tables_dir)).select("record_id", "doc_name", "kept", "doc_length")
    docs = stored(docs, "analysed")
    texts = _name_searches(spark, tables_dir, docs).select("query", F.transform(term_vector("kept"), lambda t: t["term"]).alias("terms"))
    return best_matches(stored(posting_weights(docs), "posting-weights"), texts, docs.count())


def phrase_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document name, the records whose text holds it as a phrase, with the number of places."""
    docs = stored(analysed_dump(spark, tables_dir).select("record_id", "doc_name", "kept"), "analysed")
    texts = _name_searches(spark, tables_dir, docs).select("query", F.transform("kept", porter_stem).alias("terms"))
    return phrase_matches(stored(token_positions(docs), "positions"), texts)


# Reference SQL for DuckDB over the tables registered as views under their names.

_ANALYSIS, _POSTINGS = fragment("quire.plans", "dump_analysis"), fragment("quire.plans", "dump_postings")
_STEMS = fragment("quire.functions", "porter_stem")
_NAMES = """
named AS (
  SELECT query, list_filter(regexp_extract_all(lower(regexp_replace(query, '[^a-zA-Z ]', '', 'g')), '[a-z]+'),
                            lambda x: NOT list_contains(words, x)) AS kept
  FROM (SELECT DISTINCT doc_name AS query FROM analysed), stop
)
"""
_VOCAB = "vocab AS (SELECT DISTINCT unnest(kept) AS token FROM (SELECT kept FROM analysed UNION ALL SELECT kept FROM named))"
_NAME_TERMS = """
name_terms AS (
  SELECT query, place, term
  FROM (SELECT query, unnest(kept) AS token, unnest(range(len(kept))) AS place FROM named) JOIN stems USING (token)
)
"""

SEARCH_INDEX_SQL = with_ctes(
    [_ANALYSIS, _NAMES, _VOCAB, _STEMS, _POSTINGS, _NAME_TERMS],
    """
SELECT query, rank::INTEGER AS rank, record_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY query ORDER BY score DESC, record_id) AS rank FROM (
    SELECT query, record_id,
           round(sum(ln(1 + (total - n + 0.5) / (n + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * doc_length / mean))), 6) AS score
    FROM (SELECT DISTINCT query, term FROM name_terms) JOIN tf USING (term) JOIN (SELECT record_id, doc_length FROM lengths) USING (record_id)
         JOIN (SELECT term, count(*) AS n FROM tf GROUP BY term) USING (term), (SELECT count(*) AS total, avg(doc_length) AS mean FROM lengths)
    GROUP BY ALL
  )
) WHERE rank <= 10
""",
)

PHRASE_SEARCH_SQL = with_ctes(
    [
        _ANALYSIS, _NAMES, _VOCAB, _STEMS, _NAME_TERMS,
        """
places AS (
  SELECT record_id, place, term
  FROM (SELECT record_id, unnest(kept) AS token, unnest(range(len(kept))) AS place FROM analysed) JOIN stems USING (token)
)
""",
    ],
    """
SELECT query, record_id, count(*) AS n_matches FROM (
  SELECT query, record_id, p.place - n.place AS start
  FROM (SELECT *, count(*) OVER (PARTITION BY query) AS size FROM name_terms) n JOIN places p USING (term)
  GROUP BY query, record_id, start, size HAVING count(*) = size
) GROUP BY ALL
""",
)
