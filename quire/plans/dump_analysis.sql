-- The dump's records analysed as the indexer does, for DuckDB over the tables
-- wiki_dump and stop_entries: name and body, cleaned text, tokens, kept tokens
-- (stop list 'short', exact match).
stop AS (
  SELECT coalesce(list(word), []) AS words FROM stop_entries WHERE list_name = 'short'
),
parsed AS (
  SELECT record_id, dump_file, value,
         replace(replace(lower(split_part(value, ']]', 1)), '[', ''), ']', '') AS doc_name,
         CASE WHEN strpos(value, ']]') = 0 THEN ''
              ELSE split_part(substr(value, strpos(value, ']]') + 2), ']]', 1) END AS body
  FROM wiki_dump
),
cleaned AS (
  SELECT *, lower(regexp_replace(body, '[^a-zA-Z ]', '', 'g')) AS cleaned FROM parsed
),
tokenized AS (
  SELECT *, regexp_extract_all(cleaned, '[a-z]+') AS tokens FROM cleaned
),
analysed AS (
  SELECT t.*, list_filter(t.tokens, lambda x: NOT list_contains(s.words, x)) AS kept FROM tokenized t, stop s
)
