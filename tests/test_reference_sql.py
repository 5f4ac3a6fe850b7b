"""Each table job against its DuckDB reference SQL, on normal and on odd tables."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from quire.plans import dump, revisions, snippets
from tests.conftest import as_multiset, duck_over

JOBS = {
    dump: [
        "parse_documents", "malformed_records", "clean_text", "tokenize", "remove_stopwords", "doc_lengths",
        "stem_tokens", "term_frequencies", "term_vectors", "inverted_index", "postings_text", "ranked_postings",
        "postings_for_terms", "term_document_frequency", "longest_posting_lists", "stem_collisions",
        "stopword_share", "malformed_by_file", "duplicate_names", "corpus_stats", "corpus_stats_by_file",
        "format_timestamps", "term_document_frequency_by_file", "hot_terms",
    ],
    revisions: ["parse_timestamps", "revision_times_utc", "revision_stamp_errors", "summary_term_frequencies",
                "records_to_reindex"],
    snippets: ["stem_text", "snippet_postings_text"],
}
CASES = [(module, name) for module, names in JOBS.items() for name in names]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_job_matches_reference_sql(spark, folder, module, name):
    got = as_multiset(getattr(module, name)(spark, folder).collect())
    want = as_multiset(duck_over(folder).execute(getattr(module, f"{name.upper()}_SQL")).fetchall())
    assert got == want


def test_distinct_term_estimate_within_five_percent(spark, tables):
    exact = duck_over(tables).execute(dump.DISTINCT_TERMS_SQL).fetchone()[0]
    estimate = dump.approx_distinct_terms(spark, tables).first().n_terms
    assert abs(estimate - exact) <= 0.05 * exact


def test_length_quantiles_within_one_percent_of_rank(spark, tables):
    lengths = [r[0] for r in duck_over(tables).execute(dump.SORTED_LENGTHS_SQL).fetchall()]
    n = len(lengths)
    got = dump.doc_length_quantiles(spark, tables).first()
    for q, value in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
        assert value in lengths
        ranks = [i + 1 for i, v in enumerate(lengths) if v == value]
        target = q * n
        assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_stopword_share_of_an_empty_dump(spark, tables, scratch):
    empty = pq.read_table(os.path.join(tables, "wiki_dump.parquet")).slice(0, 0)
    pq.write_table(empty, os.path.join(scratch, "wiki_dump.parquet"))
    stops = pq.read_table(os.path.join(tables, "stop_entries.parquet"))
    pq.write_table(stops, os.path.join(scratch, "stop_entries.parquet"))
    rows = dump.stopword_share(spark, scratch).collect()
    assert sorted(r.list_name for r in rows) == sorted(set(stops.column("list_name").to_pylist()))
    assert all((r.tokens, r.removed, r.share) == (0, 0, 0.0) for r in rows)
