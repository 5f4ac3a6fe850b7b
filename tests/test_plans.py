"""Physical plans: no Python in the hot path, pruned scans, prompt filters on terms."""

from __future__ import annotations

import re
import time

from pyspark.sql import functions as F

from quire.plans import dump, revisions, snippets
from tests.conftest import plan_text


def _plan(df) -> str:
    return plan_text(df)


def test_no_python_udf_in_any_plan(spark, tables):
    for job in (dump.postings_text, dump.ranked_postings, dump.term_vectors, dump.stopword_share,
                revisions.summary_term_frequencies, snippets.stem_text, revisions.revision_times_utc):
        plan = _plan(job(spark, tables))
        assert "Python" not in plan, job.__name__


def test_scan_reads_only_needed_columns(spark, tables):
    plan = _plan(dump.inverted_index(spark, tables))
    assert "ReadSchema: struct<value:string>" in plan


def test_term_frequencies_need_no_shuffle(spark, tables):
    plan = _plan(dump.term_frequencies(spark, tables))
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert all("RoundRobin" in line for line in exchanges)


def test_filter_on_term_finishes_promptly(spark, tables):
    want = sum(r.term == "from" for r in dump.term_frequencies(spark, tables).select("term").collect())
    start = time.time()
    assert dump.term_frequencies(spark, tables).where(F.col("term") == "from").count() == want > 0
    assert time.time() - start < 60


def test_ranked_postings_shuffle_postings_once_after_the_range_split(spark, tables):
    # After the range split is checkpointed, only the local ranking moves
    # postings; the offsets side aggregates to one row per task first and is
    # broadcast, so no exchange is keyed by term alone.
    plan = _plan(dump.ranked_postings(spark, tables))
    keys = [re.search(r"hashpartitioning\(([^)]*)\)", line).group(1)
            for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    by_term = [k for k in keys if k.startswith("term#")]
    assert len(by_term) == 1 and "_part" in by_term[0]
    assert "BroadcastHashJoin" in plan


def test_words_are_counted_before_stop_lists_are_looked_up(spark, small_tables):
    plan = _plan(dump.stopword_share(spark, small_tables))
    assert re.search(r"keys=\[word#\d+\], functions=\[partial_count\(1\)\]", plan)
