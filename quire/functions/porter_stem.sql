-- Porter (1980) stems of a vocabulary, for DuckDB: reads a relation
-- vocab(token) of lower-case a-z words and defines stems(token, term).
-- Same variant as the Spark expression: words of one or two letters stay,
-- bli -> ble, logi -> log, and only the longest matching suffix of a step is
-- tried. A consonant y is marked as Y first; measure tests are then:
--   vowel in stem  [aeiouy]
--   m > 0          [aeiouy][^aeiouy]
--   m > 1          [aeiouy][^aeiouy].*[aeiouy][^aeiouy]
--   m = 1 and cvc  ^[^aeiouy]+[aeiouy][^aeiouywxY]$
st0 AS (
  SELECT token, regexp_replace(token, '(^|[aeiouy])y', '\1Y', 'g') AS w FROM vocab
),
st1a AS (
  SELECT token, CASE
    WHEN suffix(w, 'sses') THEN left(w, length(w) - 2)
    WHEN suffix(w, 'ies') THEN left(w, length(w) - 2)
    WHEN suffix(w, 's') AND NOT suffix(w, 'ss') THEN left(w, length(w) - 1)
    ELSE w END AS w
  FROM st0
),
st1b_cut AS (
  SELECT token, CASE
    WHEN suffix(w, 'eed') THEN CASE WHEN regexp_matches(left(w, length(w) - 3), '[aeiouy][^aeiouy]')
                                    THEN left(w, length(w) - 1) ELSE w END
    WHEN suffix(w, 'ed') AND regexp_matches(left(w, length(w) - 2), '[aeiouy]') THEN left(w, length(w) - 2)
    WHEN suffix(w, 'ing') AND regexp_matches(left(w, length(w) - 3), '[aeiouy]') THEN left(w, length(w) - 3)
    ELSE w END AS w,
    NOT suffix(w, 'eed') AND (
      (suffix(w, 'ed') AND regexp_matches(left(w, length(w) - 2), '[aeiouy]'))
      OR (suffix(w, 'ing') AND regexp_matches(left(w, length(w) - 3), '[aeiouy]'))) AS cut
  FROM st1a
),
st1b AS (
  SELECT token, CASE
    WHEN NOT cut THEN w
    WHEN suffix(w, 'at') OR suffix(w, 'bl') OR suffix(w, 'iz') THEN w || 'e'
    WHEN regexp_matches(w, '(bb|cc|dd|ff|gg|hh|jj|kk|mm|nn|pp|qq|rr|tt|vv|ww|xx|yY)$') THEN left(w, length(w) - 1)
    WHEN regexp_matches(w, '(ll|ss|zz)$') THEN w
    WHEN regexp_matches(w, '^[^aeiouy]+[aeiouy][^aeiouywxY]$') THEN w || 'e'
    ELSE w END AS w
  FROM st1b_cut
),
st1c AS (
  SELECT token, CASE WHEN regexp_matches(w, '[aeiouy].*[yY]$') THEN left(w, length(w) - 1) || 'i' ELSE w END AS w
  FROM st1b
),
st2_rules(suffix, repl, pos) AS (
  VALUES ('ational', 'ate', 1), ('tional', 'tion', 2), ('enci', 'ence', 3), ('anci', 'ance', 4),
         ('izer', 'ize', 5), ('bli', 'ble', 6), ('alli', 'al', 7), ('entli', 'ent', 8),
         ('eli', 'e', 9), ('ousli', 'ous', 10), ('ization', 'ize', 11), ('ation', 'ate', 12),
         ('ator', 'ate', 13), ('alism', 'al', 14), ('iveness', 'ive', 15), ('fulness', 'ful', 16),
         ('ousness', 'ous', 17), ('aliti', 'al', 18), ('iviti', 'ive', 19), ('biliti', 'ble', 20),
         ('logi', 'log', 21)
),
st2_match AS (
  SELECT s.token, s.w, arg_max(r.suffix, length(r.suffix)) AS suffix, arg_max(r.repl, length(r.suffix)) AS repl
  FROM st1c s LEFT JOIN st2_rules r ON suffix(s.w, r.suffix)
  GROUP BY s.token, s.w
),
st2 AS (
  SELECT token, CASE
    WHEN suffix IS NOT NULL AND regexp_matches(left(w, length(w) - length(suffix)), '[aeiouy][^aeiouy]')
    THEN left(w, length(w) - length(suffix)) || repl ELSE w END AS w
  FROM st2_match
),
st3_rules(suffix, repl) AS (
  VALUES ('icate', 'ic'), ('ative', ''), ('alize', 'al'), ('iciti', 'ic'), ('ical', 'ic'), ('ful', ''), ('ness', '')
),
st3_match AS (
  SELECT s.token, s.w, arg_max(r.suffix, length(r.suffix)) AS suffix, arg_max(r.repl, length(r.suffix)) AS repl
  FROM st2 s LEFT JOIN st3_rules r ON suffix(s.w, r.suffix)
  GROUP BY s.token, s.w
),
st3 AS (
  SELECT token, CASE
    WHEN suffix IS NOT NULL AND regexp_matches(left(w, length(w) - length(suffix)), '[aeiouy][^aeiouy]')
    THEN left(w, length(w) - length(suffix)) || repl ELSE w END AS w
  FROM st3_match
),
st4_rules(suffix) AS (
  VALUES ('al'), ('ance'), ('ence'), ('er'), ('ic'), ('able'), ('ible'), ('ant'), ('ement'), ('ment'),
         ('ent'), ('ion'), ('ou'), ('ism'), ('ate'), ('iti'), ('ous'), ('ive'), ('ize')
),
st4_match AS (
  SELECT s.token, s.w, arg_max(r.suffix, length(r.suffix)) AS suffix
  FROM st3 s LEFT JOIN st4_rules r ON suffix(s.w, r.suffix)
  GROUP BY s.token, s.w
),
st4 AS (
  SELECT token, CASE
    WHEN suffix IS NOT NULL
         AND (suffix <> 'ion' OR regexp_matches(w, '[st]ion$'))
         AND regexp_matches(left(w, length(w) - length(suffix)), '[aeiouy][^aeiouy].*[aeiouy][^aeiouy]')
    THEN left(w, length(w) - length(suffix)) ELSE w END AS w
  FROM st4_match
),
st5a AS (
  SELECT token, CASE
    WHEN suffix(w, 'e')
         AND regexp_matches(left(w, length(w) - 1), '[aeiouy][^aeiouy]')
         AND NOT regexp_matches(left(w, length(w) - 1), '^[^aeiouy]+[aeiouy][^aeiouywxY]$')
    THEN left(w, length(w) - 1) ELSE w END AS w
  FROM st4
),
st5b AS (
  SELECT token, CASE
    WHEN suffix(w, 'll') AND regexp_matches(w, '[aeiouy][^aeiouy].*[aeiouy][^aeiouy]') THEN left(w, length(w) - 1)
    ELSE w END AS w
  FROM st5a
),
stems AS (
  SELECT token, CASE WHEN length(token) > 2 THEN replace(w, 'Y', 'y') ELSE token END AS term FROM st5b
)
