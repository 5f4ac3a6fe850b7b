"""The command line runs the indexing job and the text stemmer."""

from __future__ import annotations

import os

from quire.__main__ import main
from quire.sources import text_sinks as S
from tests.test_index import GOLDEN_CORPUS, GOLDEN_POSTINGS, _lines, _stop_file, _write


def test_index_command(spark, scratch, capsys):
    corpus = _write(scratch, "corpus.txt", GOLDEN_CORPUS)
    out = os.path.join(scratch, "out")
    assert main(["index", "--corpus", corpus, "--stopwords", _stop_file(scratch), "--output", out, "--shards", "2"]) == 0
    printed = capsys.readouterr().out
    assert "documents\t4" in printed and "average length\t3" in printed
    assert _lines(spark, f"{out}/{S.POSTINGS_DIR}") == GOLDEN_POSTINGS


def test_stem_command(spark, scratch):
    src = _write(scratch, "notes.txt", "The Ponies' meetings,\n2 cats-running!\n")
    out = os.path.join(scratch, "stemmed")
    assert main(["stem", "--input", src, "--output", out]) == 0
    got = sorted(r.value for r in spark.read.text(out).collect())
    assert got == sorted(["the poni' meet,", "2 cat-run!"])
