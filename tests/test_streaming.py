"""Streaming jobs: results equal the batch jobs, and a restart neither loses nor repeats."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from quire.plans import dump, revisions
from quire.streaming import jobs
from tests.conftest import as_multiset, duck_over


def _split_table(source: str, name: str, target_dir: str, parts: int) -> str:
    """Copy a one-file table into a folder of `parts` files, as if delivered in batches."""
    table = pq.read_table(os.path.join(source, f"{name}.parquet"))
    folder = os.path.join(target_dir, f"{name}.parquet")
    os.makedirs(folder)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder


def _stage(source: str, target: str, parts: int, names=("wiki_dump", "stop_entries")):
    for name in names:
        if name == "stop_entries":
            pq.write_table(pq.read_table(os.path.join(source, f"{name}.parquet")), os.path.join(target, f"{name}.parquet"))
        else:
            _split_table(source, name, target, parts)


def test_stream_results_equal_batch(spark, tables):
    assert as_multiset(jobs.doc_lengths_stream(spark, tables).collect()) == as_multiset(
        dump.doc_lengths(spark, tables).collect()
    )
    assert as_multiset(jobs.corpus_stats_stream(spark, tables).collect()) == as_multiset(
        dump.corpus_stats(spark, tables).collect()
    )
    assert as_multiset(jobs.revision_epoch_stream(spark, tables).collect()) == as_multiset(
        revisions.parse_timestamps(spark, tables).collect()
    )


def test_restart_from_checkpoint(spark, small_tables, scratch):
    arriving = os.path.join(scratch, "arriving")
    os.makedirs(arriving)
    full = os.path.join(scratch, "full")
    os.makedirs(full)
    _stage(small_tables, full, 3)
    # Deliver the first two files, run, then deliver the third and rerun on the same checkpoint.
    os.makedirs(os.path.join(arriving, "wiki_dump.parquet"))
    pq.write_table(pq.read_table(os.path.join(small_tables, "stop_entries.parquet")), os.path.join(arriving, "stop_entries.parquet"))
    files = sorted(os.listdir(os.path.join(full, "wiki_dump.parquet")))
    for f in files[:2]:
        os.link(os.path.join(full, "wiki_dump.parquet", f), os.path.join(arriving, "wiki_dump.parquet", f))
    work = {name: os.path.join(scratch, name) for name in ("lengths", "stats", "terms")}
    jobs.doc_lengths_stream(spark, arriving, work["lengths"])
    jobs.corpus_stats_stream(spark, arriving, work["stats"])
    jobs.term_document_frequency_stream(spark, arriving, work["terms"])
    os.link(os.path.join(full, "wiki_dump.parquet", files[2]), os.path.join(arriving, "wiki_dump.parquet", files[2]))
    lengths = jobs.doc_lengths_stream(spark, arriving, work["lengths"])
    stats = jobs.corpus_stats_stream(spark, arriving, work["stats"])
    terms = jobs.term_document_frequency_stream(spark, arriving, work["terms"])
    # A run with nothing new must change nothing.
    again = jobs.doc_lengths_stream(spark, arriving, work["lengths"])
    assert as_multiset(lengths.collect()) == as_multiset(dump.doc_lengths(spark, small_tables).collect())
    assert as_multiset(again.collect()) == as_multiset(lengths.collect())
    assert as_multiset(stats.collect()) == as_multiset(dump.corpus_stats(spark, small_tables).collect())
    assert as_multiset(terms.collect()) == as_multiset(dump.term_document_frequency(spark, small_tables).collect())


def test_term_counts_read_from_compacted_base_and_later_changes(spark, small_tables, scratch):
    staged = os.path.join(scratch, "staged")
    os.makedirs(staged)
    _stage(small_tables, staged, 5)
    work = os.path.join(scratch, "terms")
    # One file per micro-batch and a base every two batches: bases after
    # batches 1 and 3, and batch 4's changes on top of the second base.
    terms = jobs.term_document_frequency_stream(spark, staged, work, compact_every=2, files_per_trigger=1)
    assert sorted(os.listdir(os.path.join(work, "base"))) == ["batch_id=1", "batch_id=3"]
    want = as_multiset(dump.term_document_frequency(spark, small_tables).collect())
    assert as_multiset(terms.collect()) == want
    base = spark.read.parquet(os.path.join(work, "base", "batch_id=3"))
    assert base.count() > 0
    # A rerun on the same checkpoint with nothing new writes nothing and reads the same counts.
    again = jobs.term_document_frequency_stream(spark, staged, work, compact_every=2, files_per_trigger=1)
    assert sorted(os.listdir(os.path.join(work, "base"))) == ["batch_id=1", "batch_id=3"]
    assert len([d for d in os.listdir(os.path.join(work, "changes")) if d.startswith("batch_id=")]) == 5
    assert as_multiset(again.collect()) == want


def test_late_and_neighbouring_files(spark, small_tables, scratch):
    """A file much older than those seen is read after a restart; a file beside a one-file table is not."""
    folder = os.path.join(scratch, "old")
    os.makedirs(folder)
    _stage(small_tables, folder, 2)
    late = os.path.join(folder, "wiki_dump.parquet", "part-001.parquet")
    aside = os.path.join(scratch, "late.parquet")
    os.rename(late, aside)
    work = os.path.join(scratch, "late-work")
    jobs.doc_lengths_stream(spark, folder, work)
    os.rename(aside, late)
    month_ago = os.path.getmtime(late) - 30 * 86400
    os.utime(late, (month_ago, month_ago))
    want = as_multiset(dump.doc_lengths(spark, small_tables).collect())
    assert as_multiset(jobs.doc_lengths_stream(spark, folder, work).collect()) == want

    single = os.path.join(scratch, "single")
    os.makedirs(single)
    for name in ("wiki_dump.parquet", "wiki_dump.parquet.bak", "stop_entries.parquet"):
        pq.write_table(pq.read_table(os.path.join(small_tables, name.removesuffix(".bak"))), os.path.join(single, name))
    assert as_multiset(jobs.doc_lengths_stream(spark, single).collect()) == want


def test_long_stop_list_in_streams(spark, small_tables, scratch):
    """100,000 stop words, some of them of the dump, give the batch results."""
    folder = os.path.join(scratch, "long-list")
    os.makedirs(folder)
    pq.write_table(pq.read_table(os.path.join(small_tables, "wiki_dump.parquet")), os.path.join(folder, "wiki_dump.parquet"))
    words = [r.term for r in dump.term_document_frequency(spark, small_tables).limit(200).collect()]
    words += [f"word{i}" for i in range(100_000)]
    entries = pa.table({"list_name": ["short"] * len(words), "line_no": pa.array(range(1, len(words) + 1), pa.int32()), "word": words})
    pq.write_table(entries, os.path.join(folder, "stop_entries.parquet"))
    for name in ("doc_lengths", "corpus_stats", "term_document_frequency"):
        got = as_multiset(getattr(jobs, f"{name}_stream")(spark, folder).collect())
        assert got == as_multiset(getattr(dump, name)(spark, folder).collect())


def test_index_follows_edits_in_any_order(spark, small_tables, scratch):
    """Edits arrive in reverse and partly twice, over a restart."""
    want = as_multiset(duck_over(small_tables).execute(jobs.INDEX_EDITS_STREAM_SQL).fetchall())
    arriving, work = os.path.join(scratch, "edits"), os.path.join(scratch, "edits-work")
    os.makedirs(os.path.join(arriving, "revision_log.parquet"))
    for name in ("wiki_dump.parquet", "stop_entries.parquet"):
        pq.write_table(pq.read_table(os.path.join(small_tables, name)), os.path.join(arriving, name))
    log = pq.read_table(os.path.join(small_tables, "revision_log.parquet"))
    log = log.take(list(range(log.num_rows))[::-1])
    half = log.num_rows // 2
    for i, part in enumerate([log.slice(0, half), log.slice(half - 5), log.slice(3, half)]):
        pq.write_table(part, os.path.join(arriving, "revision_log.parquet", f"part-{i}.parquet"))
        got = jobs.index_edits_stream(spark, arriving, work, compact_every=2)
    assert as_multiset(got.collect()) == want
    assert as_multiset(jobs.index_edits_stream(spark, arriving, work, compact_every=2).collect()) == want
