-- Free texts analysed as the indexer does, for DuckDB: reads a relation
-- texts(doc_key, doc_name, body) and stop_entries; defines t_kept with the kept
-- tokens of each text (stop list 'short').
stop AS (
  SELECT coalesce(list(word), []) AS words FROM stop_entries WHERE list_name = 'short'
),
t_cleaned AS (
  SELECT *, lower(regexp_replace(coalesce(body, ''), '[^a-zA-Z ]', '', 'g')) AS cleaned FROM texts
),
t_kept AS (
  SELECT c.*, list_filter(regexp_extract_all(c.cleaned, '[a-z]+'), lambda x: NOT list_contains(s.words, x)) AS kept
  FROM t_cleaned c, stop s
)
