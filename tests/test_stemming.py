"""Porter stemming: golden stems, a brute-force check, and stemmed text."""

from __future__ import annotations

import string

from hypothesis import given, settings
from hypothesis import strategies as st

from quire.functions.porter import porter_stem
from quire.operators.stemming import stem_text
from tests.conftest import plan_text
from tests.porter_reference import stem as reference_stem

# Hand-derived token:stem pairs covering every step of the algorithm.
GOLDEN = """
caresses:caress ponies:poni ties:ti caress:caress cats:cat feed:feed agreed:agre
disabled:disabl matting:mat mating:mate meeting:meet milling:mill messing:mess meetings:meet
aed:a eed:eed oed:o ion:ion
happy:happi sky:sky say:sai saying:sai syzygy:syzygi
relational:relat conditional:condit rational:ration digitizer:digit possibly:possibl
archaeology:archaeolog generalization:gener hopefulness:hope
triplicate:triplic formative:form electrical:electr goodness:good
allowance:allow replacement:replac element:element adoption:adopt opinion:opinion homologous:homolog
probate:probat rate:rate cease:ceas controlling:control roll:roll
is:is as:as was:wa this:thi ies:i ing:ing running:run runs:run ands:and
""".split()


def _stems(spark, words):
    df = spark.createDataFrame([(w,) for w in words], "token string")
    return {r.token: r.term for r in df.select("token", porter_stem("token").alias("term")).collect()}


def test_golden_stems(spark):
    pairs = dict(p.split(":") for p in GOLDEN)
    assert _stems(spark, list(pairs)) == pairs


def test_reference_agrees_with_golden():
    pairs = dict(p.split(":") for p in GOLDEN)
    assert {w: reference_stem(w) for w in pairs} == pairs


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="aeiouybcdlmnrstgz", min_size=1, max_size=14), min_size=1, max_size=60))
def test_random_words_match_reference(spark, words):
    got = _stems(spark, words)
    assert got == {w: reference_stem(w) for w in words}


def test_dump_vocabulary_matches_reference(spark, tables):
    from quire.plans import dump

    rows = dump.stem_tokens(spark, tables).collect()
    assert rows
    wrong = [(r.token, r.term) for r in rows if reference_stem(r.token) != r.term]
    assert wrong == []


def test_null_and_short_words(spark):
    df = spark.createDataFrame([(None,), ("a",), ("by",), ("",)], "token string")
    out = [r.term for r in df.select(porter_stem("token").alias("term")).collect()]
    assert out == [None, "a", "by", ""]


def test_stem_text_keeps_everything_but_letter_runs(spark):
    df = spark.createDataFrame(
        [(1, "The Ponies' meetings,\n2 cats-running!"), (2, None), (3, "café ÜBER  x\ty"), (4, "")],
        "id long, body string",
    )
    got = {r.id: r.stemmed for r in stem_text(df, "body").collect()}
    assert got[1] == "the poni' meet,\n2 cat-run!"
    assert got[2] == ""
    assert got[3] == "café Über  x\ty"
    assert got[4] == ""


def test_stem_text_has_no_length_cap(spark):
    long_word = "re" + "al" * 400 + "izations"
    df = spark.createDataFrame([(1, long_word)], "id long, body string")
    assert stem_text(df, "body").first().stemmed == reference_stem(long_word.lower())


def test_no_python_in_stemming_plan(spark):
    df = spark.createDataFrame([(w,) for w in string.ascii_lowercase], "token string")
    plan = plan_text(df.select(porter_stem("token")))
    assert "Python" not in plan
