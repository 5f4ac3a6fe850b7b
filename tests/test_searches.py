"""Searches and page ranks against reference SQL and plain versions."""

from __future__ import annotations

import os
import re

import numpy as np
import pytest

from quire.plans import link_graph, searches
from tests.conftest import as_multiset, duck_over


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["search_index", "phrase_search"])
def test_searches_match_reference_sql(spark, data_root, folder, name):
    folder = os.path.join(data_root, folder)
    got = as_multiset(getattr(searches, name)(spark, folder).collect())
    assert got == as_multiset(duck_over(folder).execute(getattr(searches, f"{name.upper()}_SQL")).fetchall())


def test_frequent_terms_find_the_best_of_many_records(spark, monkeypatch):
    monkeypatch.setattr(searches, "HEAD", 12)
    pick = np.random.default_rng(1)
    docs = [(i, ["a"] * int(pick.integers(0, 9)) + ["b"] * int(pick.integers(0, 9)) + ["c"] * (i % 90 == 0) + ["d"] * int(pick.integers(1, 30))) for i in range(900)]
    table = spark.createDataFrame([(i, kept, len(kept)) for i, kept in docs], "record_id long, kept array<string>, doc_length long")
    texts = [("both", ["a", "b"]), ("rare", ["a", "c"]), ("one", ["a"]), ("all", ["a", "b", "c", "d"]), ("none", ["x"]), ("twin", ["a", "b"])]
    weights = searches.stored(searches.posting_weights(table), "weights")
    got = {tuple(r) for r in searches.best_matches(weights, spark.createDataFrame(texts, "query string, terms array<string>"), 900).collect()}
    mean, want = np.mean([len(kept) for _, kept in docs]), set()
    for query, terms in texts:
        scores = {}
        for term in terms:
            n = sum(term in kept for _, kept in docs)
            for i, kept in docs:
                if tf := kept.count(term):
                    scores[i] = scores.get(i, 0) + np.log(1 + (900.5 - n) / (n + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(kept) / mean))
        best = sorted(scores, key=lambda i: (-round(scores[i], 6), i))[:10]
        want |= {(query, rank, i, round(scores[i], 6)) for rank, i in enumerate(best, 1)}
    assert as_multiset(got) == as_multiset(want)


def test_long_searches_keep_only_their_best_records(spark, monkeypatch):
    terms = [f"t{i}" for i in range(40)]
    docs = [(i, [t for j, t in enumerate(terms) if (i * 7 + j * j) % 3], 27) for i in range(2000)]
    weights = searches.stored(searches.posting_weights(spark.createDataFrame(docs, "record_id long, kept array<string>, doc_length long")), "weights")
    kept, store = [], searches.stored
    monkeypatch.setattr(searches, "stored", lambda df, name: kept.append(store(df, name)) or kept[-1])
    texts = spark.createDataFrame([(str(n), terms[n:]) for n in range(5)], "query string, terms array<string>")
    assert searches.best_matches(weights, texts, 2000).count() == 50
    assert sum(df.count() for df in kept) < 2000


def test_blocks_and_shares_give_the_same_matches(spark, small_tables, monkeypatch):
    whole = as_multiset(searches.search_index(spark, small_tables).collect())
    monkeypatch.setattr(searches, "LISTED", 20)
    monkeypatch.setattr(searches, "SEARCHING", 15)
    assert as_multiset(searches.search_index(spark, small_tables).collect()) == whole


def test_overlapping_phrases_count(spark):
    docs = spark.createDataFrame([(1, list("xyxyx")), (2, list("yx")), (3, []), (4, list("xxyxzyxyz"))], "record_id long, kept array<string>")
    texts = spark.createDataFrame([("a", list("xyx")), ("b", ["x"]), ("c", list("xz")), ("d", []), ("e", list("xyx")), ("f", list("zz"))], "query string, terms array<string>")
    got = {tuple(r) for r in searches.phrase_matches(searches.stored(searches.token_positions(docs), "positions"), texts).collect()}
    assert got == {("a", 1, 2), ("a", 4, 1), ("e", 1, 2), ("e", 4, 1), ("b", 1, 3), ("b", 2, 1), ("b", 4, 4), ("c", 4, 1)}


def _solved(names: list[str], links: set[tuple[str, str]]) -> dict[str, float]:
    n, place = len(names), {name: i for i, name in enumerate(names)}
    follow, out = np.zeros((n, n)), np.zeros(n)
    for source, target in links:
        out[place[source]] += 1
        follow[place[target], place[source]] = 1
    follow = np.where(out > 0, follow / np.maximum(out, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - 0.85 * follow, np.full(n, 0.15 / n))))


def test_page_ranks_solve_the_equations(spark, data_root):
    folder = os.path.join(data_root, "odd")
    values = [v for v, in duck_over(folder).execute("SELECT value FROM wiki_dump").fetchall()]
    name = lambda v: v.split("]]")[0].lower().replace("[", "").replace("]", "")
    pages = sorted({name(v) for v in values})
    links = {(name(v), t.split("|")[0].lower()) for v in values for t in re.findall(r"\[\[([^\[\]]*)\]\]", v.partition("]]")[2])}
    links = {link for link in links if link[1] in pages}
    want, rows = _solved(pages, links), link_graph.link_rank(spark, folder).collect()
    assert len(rows) == len(pages) and abs(sum(r.score for r in rows) - 1) < 1e-9
    assert all(abs(r.score / want[r.doc_name] - 1) < 1e-8 for r in rows)
    assert {r.doc_name: r.n_in for r in rows if r.n_in} == {p: n for p in pages if (n := sum(t == p for _, t in links))}


def test_page_ranks_of_cycles(spark):
    cycles = [("a", "a"), ("b", "c"), ("c", "b"), ("d", "e"), ("e", "f"), ("f", "d"), *((f"r{i}", f"r{(i + 1) % 5}") for i in range(5)), ("x", "a"), ("a", "d"), ("r0", "b")]
    names = sorted({page for link in cycles for page in link} | {"alone"})
    got = link_graph.rank_pages(spark.createDataFrame([(n,) for n in names], "doc_name string"), spark.createDataFrame(cycles, "source string, target string"))
    want = _solved(names, set(cycles))
    assert all(abs(r.score / want[r.doc_name] - 1) < 1e-8 for r in got.collect())
