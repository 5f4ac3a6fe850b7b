"""Column expressions for reading `[[Title]] body` records.

Every function takes and returns a `Column`, so each one compiles into the
surrounding whole-stage code and runs once per row without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The marker that ends a title and, once more, the indexed part of a body.
TITLE_END = "]]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def record_name(value: Column | str) -> Column:
    """Text before the first `]]` (all of it if none), lower-cased, `[` and `]` removed.

    The name is not trimmed; digits, punctuation and accents stay.
    """
    v = F.coalesce(_col(value), F.lit(""))
    return F.translate(F.lower(F.substring_index(v, TITLE_END, 1)), "[]", "")


def record_body(value: Column | str) -> Column:
    """Text after the first `]]` up to the next `]]` or the end; `""` without `]]`.

    Everything after an inline link's closing brackets is therefore not part
    of the body: the indexed text of a record is its first section only.
    """
    v = F.coalesce(_col(value), F.lit(""))
    first = F.instr(v, TITLE_END)
    rest = F.substring(v, first + 2, F.lit(2**31 - 1))
    return F.when(first == 0, F.lit("")).otherwise(F.substring_index(rest, TITLE_END, 1))


def malformed_reason(value: Column | str) -> Column:
    """`no_body` / `delimiters_only` for a record without a body, else null.

    A record has no body when it has no `]]`, or when every piece after the
    first of a left-to-right split at `]]` is empty. A value made only of
    `]]` pairs is reported as `delimiters_only`.
    """
    v = F.coalesce(_col(value), F.lit(""))
    first = F.instr(v, TITLE_END)
    rest = F.substring(v, first + 2, F.lit(2**31 - 1))
    no_body = (first == 0) | rest.rlike(r"^(\]\])*\z")
    return (
        F.when(v.rlike(r"^(\]\])+\z"), F.lit("delimiters_only"))
        .when(no_body, F.lit("no_body"))
    )


def clean(text: Column | str) -> Column:
    """Delete every character but ASCII letters and space, then lower-case.

    Deleting (not replacing) joins neighbours: `end.\\nStart` gives `endstart`.
    A null text is an empty document.
    """
    t = F.coalesce(_col(text), F.lit(""))
    return F.lower(F.regexp_replace(t, "[^a-zA-Z ]", ""))


def words(cleaned: Column | str) -> Column:
    """Maximal runs of `a-z`, in order, repeats kept, never an empty string."""
    return F.regexp_extract_all(_col(cleaned), F.lit("[a-z]+"), 0)


def drop_stop_words(tokens: Column | str, stop_words: list[str]) -> Column:
    """Tokens not exactly equal to any stop word, order and repeats kept.

    Matching is case-sensitive and untrimmed. The list becomes an `InSet`
    hash lookup inside a lambda, so it costs one probe per token.
    """
    toks = _col(tokens)
    if not stop_words:
        return toks
    return F.filter(toks, lambda t: ~t.isin(list(stop_words)))
