"""Posting blocks and pages over hand-made postings and the tables."""

from __future__ import annotations

from quire.plans import stored_postings as S
from tests.conftest import as_multiset, duck_over


def test_blocks_hold_every_posting_of_a_hot_term_in_rank_order(spark):
    rows = [("hot", i, f"n{i}", 1000 - i, i + 1) for i in range(300)] + [("rare", 7, "n7", 2, 1)]
    ranked = spark.createDataFrame(rows, "term string, record_id long, doc_name string, tf long, rank long")
    blocks = {(b.term, b.block_no): b.postings for b in S.in_blocks(ranked).collect()}
    assert {k: len(v) for k, v in blocks.items()} == {("hot", 0): 128, ("hot", 1): 128, ("hot", 2): 44, ("rare", 0): 1}
    assert [p.record_id for k in range(3) for p in blocks["hot", k]] == list(range(300))


def test_pages_join_to_the_whole_list(spark, scratch):
    rows = [("t", i, "n", 1, i + 1) for i in range(25)] + [("u", 1, "n", 1, 1)]
    S.store_postings(spark.createDataFrame(rows, "term string, record_id long, doc_name string, tf long, rank long"), f"{scratch}/p")
    pages = [[r.record_id for r in S.read_page(spark, f"{scratch}/p", "t", a, a + 9).orderBy("rank").collect()] for a in (1, 11, 21, 31)]
    assert pages == [list(range(10)), list(range(10, 20)), list(range(20, 25)), []]


def test_match_reference_sql(spark, tables):
    con = duck_over(tables)
    for job, sql in ((S.posting_blocks, S.POSTING_BLOCKS_SQL), (S.postings_page, S.POSTINGS_PAGE_SQL)):
        assert as_multiset(job(spark, tables).collect()) == as_multiset(con.execute(sql).fetchall())
