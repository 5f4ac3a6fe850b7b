"""Porter (1980) stemming as a native Spark expression.

The algorithm is M. F. Porter, "An algorithm for suffix stripping",
Program 14(3), 1980, in the variant that leaves words of one or two letters
alone, maps `bli` to `ble` (instead of `abli` to `able`) and adds `logi` to
`log` in step 2. In every step only the longest matching suffix is tried: if
its condition fails the word is left as it is.

The expression needs no Python at run time. A consonant `y` is first marked as
`Y`, which turns every measure test into a plain regular expression. The steps
then run as one `aggregate` over the step numbers, whose accumulator is a
lambda variable holding the word so far: each step mentions its input many
times, but as a variable, so the expression tree grows with the number of
rules and not with the product of the steps, and filters on a stemmed column
stay cheap to plan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Measure tests on a marked stem (consonant y written as Y).
HAS_VOWEL = "[aeiouy]"
M_GT_0 = "[aeiouy][^aeiouy]"
M_GT_1 = "[aeiouy][^aeiouy].*[aeiouy][^aeiouy]"
M_EQ_1_CVC = "^[^aeiouy]+[aeiouy][^aeiouywxY]$"
DOUBLE_END = "(bb|cc|dd|ff|gg|hh|jj|kk|mm|nn|pp|qq|rr|tt|vv|ww|xx|yY)$"
KEPT_DOUBLE_END = "(ll|ss|zz)$"
MARK_CONSONANT_Y = "(^|[aeiouy])y"

# Step 2 suffix replacements, applied when the stem has m > 0, in the order of
# the algorithm (with bli -> ble and the added logi -> log).
STEP2_RULES = [
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"),
    ("izer", "ize"), ("bli", "ble"), ("alli", "al"), ("entli", "ent"),
    ("eli", "e"), ("ousli", "ous"), ("ization", "ize"), ("ation", "ate"),
    ("ator", "ate"), ("alism", "al"), ("iveness", "ive"), ("fulness", "ful"),
    ("ousness", "ous"), ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"),
    ("logi", "log"),
]

# Step 3 suffix replacements, applied when the stem has m > 0.
STEP3_RULES = [
    ("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"),
    ("ical", "ic"), ("ful", ""), ("ness", ""),
]

# Step 4 suffixes, removed when the stem has m > 1 (`ion` only after s or t).
STEP4_SUFFIXES = [
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment",
    "ent", "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize",
]


def _longest_first(suffixes: list[str]) -> list[str]:
    """Order suffixes so that a suffix is tested before any suffix it ends with."""
    return sorted(suffixes, key=len, reverse=True)


def _bind(value: Column, step: Callable[[Column], Column]) -> Column:
    """Evaluate `step` on `value` through a lambda variable."""
    return F.element_at(F.transform(F.array(value), step), 1)


def _drop(x: Column, n: int) -> Column:
    return x.substr(F.lit(1), F.length(x) - n)


def _step1a(x: Column) -> Column:
    return (
        F.when(x.endswith("sses"), _drop(x, 2))
        .when(x.endswith("ies"), _drop(x, 2))
        .when(x.endswith("s") & ~x.endswith("ss"), _drop(x, 1))
        .otherwise(x)
    )


def _step1b_tail(s: Column) -> Column:
    """Repairs after removing `ed` or `ing`."""
    return (
        F.when(s.endswith("at") | s.endswith("bl") | s.endswith("iz"), F.concat(s, F.lit("e")))
        .when(s.rlike(DOUBLE_END), _drop(s, 1))
        .when(s.rlike(KEPT_DOUBLE_END), s)
        .when(s.rlike(M_EQ_1_CVC), F.concat(s, F.lit("e")))
        .otherwise(s)
    )


def _step1b(x: Column) -> Column:
    before_ed, before_ing = _drop(x, 2), _drop(x, 3)
    return (
        F.when(x.endswith("eed"), F.when(_drop(x, 3).rlike(M_GT_0), _drop(x, 1)).otherwise(x))
        .when(x.endswith("ed") & before_ed.rlike(HAS_VOWEL), _bind(before_ed, _step1b_tail))
        .when(x.endswith("ing") & before_ing.rlike(HAS_VOWEL), _bind(before_ing, _step1b_tail))
        .otherwise(x)
    )


def _step1c(x: Column) -> Column:
    ends_y = x.endswith("y") | x.endswith("Y")
    return F.when(ends_y & _drop(x, 1).rlike(HAS_VOWEL), F.concat(_drop(x, 1), F.lit("i"))).otherwise(x)


def _by_last_letter(x: Column, suffixes: list[str], branch: Callable[[str], Column],
                    test: Callable[[str], Column] | None = None) -> Column:
    """First matching suffix's `branch`, or `x`; suffixes are tried longest first.

    The suffixes are grouped by their last letter, which a word matches for
    one group at most, so a word is tested against one group's suffixes
    instead of all of them. Higher-order functions evaluate expressions one
    node at a time, so fewer tests make the stemmer markedly faster.
    """
    test = test or x.endswith
    groups: dict[str, list[str]] = {}
    for suffix in _longest_first(suffixes):
        groups.setdefault(suffix[-1], []).append(suffix)
    out = None
    for last, members in groups.items():
        inner = None
        for suffix in members:
            inner = F.when(test(suffix), branch(suffix)) if inner is None else inner.when(test(suffix), branch(suffix))
        inner = inner.otherwise(x)
        out = F.when(x.endswith(last), inner) if out is None else out.when(x.endswith(last), inner)
    return out.otherwise(x)


def _replace_step(rules: list[tuple[str, str]], condition: str) -> Callable[[Column], Column]:
    table = dict(rules)

    def step(x: Column) -> Column:
        def branch(suffix: str) -> Column:
            stem = _drop(x, len(suffix))
            return F.when(stem.rlike(condition), F.concat(stem, F.lit(table[suffix]))).otherwise(x)

        return _by_last_letter(x, list(table), branch)

    return step


def _step4(x: Column) -> Column:
    def branch(suffix: str) -> Column:
        stem = _drop(x, len(suffix))
        return F.when(stem.rlike(M_GT_1), stem).otherwise(x)

    def test(suffix: str) -> Column:
        return (x.endswith("sion") | x.endswith("tion")) if suffix == "ion" else x.endswith(suffix)

    return _by_last_letter(x, STEP4_SUFFIXES, branch, test)


def _step5(x: Column) -> Column:
    stem = _drop(x, 1)
    drop_e = x.endswith("e") & stem.rlike(M_GT_0) & ~stem.rlike(M_EQ_1_CVC)
    return F.when(drop_e, stem).otherwise(x)


def _step5b(x: Column) -> Column:
    return F.when(x.endswith("ll") & x.rlike(M_GT_1), _drop(x, 1)).otherwise(x)


_STEPS = [
    _step1a,
    _step1b,
    _step1c,
    _replace_step(STEP2_RULES, M_GT_0),
    _replace_step(STEP3_RULES, M_GT_0),
    _step4,
    _step5,
    _step5b,
]


def porter_stem(word: Column | str) -> Column:
    """Stem of a lower-case word of `a-z` letters; words of one or two letters stay.

    Null stays null. Characters other than `a-z` are not expected; callers
    lower-case and split text into letter runs first.
    """
    w = F.col(word) if isinstance(word, str) else word
    marked = F.when(w.contains("y"), F.regexp_replace(w, MARK_CONSONANT_Y, "$1Y")).otherwise(w)

    def apply_step(acc: Column, number: Column) -> Column:
        out = F.when(number == 0, _STEPS[0](acc))
        for k, step in enumerate(_STEPS[1:], start=1):
            out = out.when(number == k, step(acc))
        return out

    stemmed = F.aggregate(F.array(*[F.lit(k) for k in range(len(_STEPS))]), marked, apply_step)
    return F.when(F.length(w) > 2, F.translate(stemmed, "Y", "y")).otherwise(w)
