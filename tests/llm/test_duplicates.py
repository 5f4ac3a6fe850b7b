"""Deduplication operators against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from quire.llm.near_duplicates import fast_sketches, near_duplicates
from quire.llm.repeated_lines import remove_repeated_units
from quire.llm.repeated_substrings import remove_repeats
from quire.llm.tables import connected, ranked_within


def _shingles(text, n):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


@pytest.mark.parametrize(("n_words", "percent"), [(3, 85), (5, 80)])
def test_components_equal_all_pairs(docs, texts, n_words, percent):
    sets = {i: _shingles(text, n_words) for i, text, _ in texts}
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common) and label[a] > label[b]:
                    label[a], changed = label[b], True
    got = {r.doc_id: r for r in near_duplicates(docs, n_words, percent / 100).collect()}
    assert {i: r.component_id for i, r in got.items()} == label
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (i == label[i]) for i, r in got.items())


def test_sketches_fill_and_estimate_similarity():
    values = np.random.default_rng(1).integers(0, 2**63, 600).astype(np.uint64)
    sets = [values[:500], values[100:], values[:1]]
    sketch = fast_sketches(np.concatenate(sets), np.cumsum([0, *map(len, sets)]), 512)
    assert (sketch != np.iinfo(np.uint64).max).all()
    assert abs((sketch[0] == sketch[1]).mean() - 400 / 600) < 0.1


def _repeated(texts, length):
    """For each text, a flag for every byte that also lies in a string of a smaller id."""
    first, flags = {}, {}
    for i, text, *_ in sorted(texts):
        data = (text or "").encode()
        flags[i] = bytearray(len(data))
        for p in range(len(data) - length + 1):
            if first.setdefault(data[p : p + length], i) < i:
                flags[i][p : p + length] = b"\1" * length
    return flags


@pytest.mark.parametrize("length", [9, 50])
def test_removed_bytes_equal_brute_force(docs, texts, length):
    flags = _repeated(texts, length)
    rows = remove_repeats(docs.withColumn("removed_by", F.lit(1)), length).collect()
    assert len(rows) == len(texts)
    for row in rows:
        data = (row.text or "").encode()
        assert bytes(row.kept_bytes) == bytes(b for b, gone in zip(data, flags[row.doc_id]) if not gone)
        spans = [p for s in row.removed for p in range(s.start, s.start + s.length)]
        assert spans == [p for p, gone in enumerate(flags[row.doc_id]) if gone]


def test_first_of_equal_lines_stays(spark):
    rows = [(1, "a b c d e\nshort\nshort"), (2, "new words are here now\nA  b c d\te"), (3, None), (4, ""), (5, "a b c d e\na b c d e")]
    got = {r.doc_id: r for r in remove_repeated_units(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [u.text for u in got[1].kept_units] == ["a b c d e", "short"]
    assert [tuple(r) for r in got[2].removed] == [(1, 23, 10, 1)]
    assert got[3].kept_units == [] and [u.text for u in got[4].kept_units] == [""]
    assert [r.start for r in got[5].removed] == [0, 10]


def test_short_and_unspaced_lines_are_deduplicated(spark):
    rows = [(1, "Go\n\n一二三四五六七八。"), (2, "一二三四五六七八。\n\ngo\nnew"), (3, " \n GO ")]
    got = {r.doc_id: r for r in remove_repeated_units(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: [u.text for u in r.kept_units] for i, r in got.items()} == {1: ["Go", "", "一二三四五六七八。"], 2: ["", "new"], 3: [" "]}
    assert [tuple(r) for r in got[2].removed] == [(0, 0, 9, 1), (2, 11, 2, 1)]


def _without_repeats(texts, sentence_words):
    """Each text with its repeated lines and long sentences cut out, by a plain pass in the order of ids."""
    seen, rest = {}, {}
    plain = lambda part: " ".join(part.lower().split())
    for i, text in sorted(texts):
        lines = []
        for number, line in enumerate(text.split("\n")):
            pieces = re.findall(r".+?(?:(?<=[.!?])[ \t]+|$)", line) or [line]
            whole = seen.setdefault(plain(line), (i, number)) if plain(line) else (i, number)
            left = ""
            for piece in pieces:
                long = len(pieces) > 1 and len(piece.split()) >= sentence_words
                left += piece if not long or seen.setdefault(plain(piece), (i, number, piece)) == (i, number, piece) else ""
            if whole == (i, number) and (left or not line):
                lines.append(left)
        rest[i] = "\n".join(lines)
    return rest


def test_repeated_sentences_are_cut_out_of_longer_lines(spark):
    pick = random.Random(9)
    sentence = lambda: " ".join(pick.choice("abcdefghijkl") * 3 for _ in range(pick.randint(2, 9))) + pick.choice(".!?")
    known = [sentence() for _ in range(40)]
    line = lambda: " ".join(dict.fromkeys(pick.choice([*known, sentence()]) for _ in range(pick.randint(0, 5))))
    texts = [(i, "\n".join(line() for _ in range(pick.randint(1, 5)))) for i in range(150)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("removed", F.lit("given")).withColumn("kept_units", F.lit(1))
    rows = remove_repeated_units(docs, sentence_words=5).collect()
    assert {r.doc_id: "\n".join(u.text for u in r.kept_units) for r in rows} == _without_repeats(texts, 5)
    assert sum(len(r.removed) for r in rows) > 100
    for row in rows:  # what was removed and what was kept make up the whole text
        gone = {p for s in row.removed for p in range(s.start, s.start + s.length)}
        left = "".join(c for p, c in enumerate(row.text) if p not in gone).replace("\n", "")
        assert left == "".join(u.text for u in row.kept_units)


def test_columns_with_the_operators_names(spark):
    names = ["copied", "starts", "counts", "removed", "kept_bytes"]
    docs = spark.createDataFrame([(1, "same text " * 9), (2, "same text " * 9)], "doc_id long, text string")
    rows = remove_repeats(docs.withColumns({name: F.lit(name) for name in names})).orderBy("doc_id").collect()
    assert [bytes(r.kept_bytes) for r in rows] == [b"same text " * 9, b""]
    assert all((r.copied, r.starts, r.counts) == ("copied", "starts", "counts") for r in rows)


def test_empty_tables(no_docs):
    assert near_duplicates(no_docs).collect() == []
    assert remove_repeats(no_docs).collect() == []
    assert remove_repeated_units(no_docs).collect() == []


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 150), (150, 200)]
    got = {r.id: r.component for r in connected(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)} | {150: 150, 200: 150}


def test_ranks_have_no_gaps(spark):
    rows = [(i, i % 3 if i % 5 else None) for i in range(500)]
    ranked = ranked_within(spark.createDataFrame(rows, "id long, k long"), ["k"], ["id"], "rank").collect()
    for key in (0, 1, 2, None):
        ranks = sorted(r["rank"] for r in ranked if r.k == key)
        assert ranks == list(range(len(ranks)))
