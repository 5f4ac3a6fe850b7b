"""A plain-Python Porter stemmer, written from the 1980 paper, to check the Spark one.

Same variant: words of one or two letters stay, step 2 maps bli to ble and
logi to log, and in each step only the longest matching suffix is tried.
"""

from __future__ import annotations

VOWELS = set("aeiou")


def _is_consonant(word: str, i: int) -> bool:
    ch = word[i]
    if ch in VOWELS:
        return False
    if ch == "y":
        return i == 0 or not _is_consonant(word, i - 1)
    return True


def _m(stem: str) -> int:
    forms = "".join("c" if _is_consonant(stem, i) else "v" for i in range(len(stem)))
    runs, last = [], None
    for f in forms:
        if f != last:
            runs.append(f)
            last = f
    text = "".join(runs)
    return text.count("vc")


def _has_vowel(stem: str) -> bool:
    return any(not _is_consonant(stem, i) for i in range(len(stem)))


def _double_consonant(word: str) -> bool:
    return len(word) >= 2 and word[-1] == word[-2] and _is_consonant(word, len(word) - 1)


def _cvc(word: str) -> bool:
    if len(word) < 3:
        return False
    n = len(word)
    return (
        _is_consonant(word, n - 1)
        and not _is_consonant(word, n - 2)
        and _is_consonant(word, n - 3)
        and word[-1] not in "wxy"
    )


def _replace_longest(word: str, rules: list[tuple[str, str]], min_m: int) -> str:
    matches = [(s, r) for s, r in rules if word.endswith(s)]
    if not matches:
        return word
    suffix, repl = max(matches, key=lambda sr: len(sr[0]))
    stem = word[: len(word) - len(suffix)]
    return stem + repl if _m(stem) > min_m else word


STEP2 = [
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"), ("izer", "ize"),
    ("bli", "ble"), ("alli", "al"), ("entli", "ent"), ("eli", "e"), ("ousli", "ous"),
    ("ization", "ize"), ("ation", "ate"), ("ator", "ate"), ("alism", "al"), ("iveness", "ive"),
    ("fulness", "ful"), ("ousness", "ous"), ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"),
    ("logi", "log"),
]
STEP3 = [("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"), ("ical", "ic"), ("ful", ""), ("ness", "")]
STEP4 = ["al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent", "ion", "ou",
         "ism", "ate", "iti", "ous", "ive", "ize"]


def stem(word: str) -> str:
    if len(word) <= 2:
        return word
    w = word
    # 1a
    if w.endswith("sses") or w.endswith("ies"):
        w = w[:-2]
    elif w.endswith("s") and not w.endswith("ss"):
        w = w[:-1]
    # 1b
    if w.endswith("eed"):
        if _m(w[:-3]) > 0:
            w = w[:-1]
    else:
        cut = None
        if w.endswith("ed") and _has_vowel(w[:-2]):
            cut = w[:-2]
        elif w.endswith("ing") and _has_vowel(w[:-3]):
            cut = w[:-3]
        if cut is not None:
            w = cut
            if w.endswith(("at", "bl", "iz")):
                w += "e"
            elif _double_consonant(w):
                if w[-1] not in "lsz":
                    w = w[:-1]
            elif _m(w) == 1 and _cvc(w):
                w += "e"
    # 1c
    if w.endswith("y") and _has_vowel(w[:-1]):
        w = w[:-1] + "i"
    w = _replace_longest(w, STEP2, 0)
    w = _replace_longest(w, STEP3, 0)
    # 4
    matches = [s for s in STEP4 if w.endswith(s)]
    if matches:
        suffix = max(matches, key=len)
        stem_part = w[: len(w) - len(suffix)]
        if suffix != "ion" or stem_part.endswith(("s", "t")):
            if _m(stem_part) > 1:
                w = stem_part
    # 5a
    if w.endswith("e"):
        m = _m(w[:-1])
        if m > 1 or (m == 1 and not _cvc(w[:-1])):
            w = w[:-1]
    # 5b
    if w.endswith("ll") and _m(w) > 1:
        w = w[:-1]
    return w
