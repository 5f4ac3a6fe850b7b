-- Term frequencies and lengths of the analysed dump, for DuckDB; follows
-- dump_analysis.sql and porter_stem.sql.
occurrences AS (
  SELECT o.record_id, o.doc_name, s.term
  FROM (SELECT record_id, doc_name, unnest(kept) AS token FROM analysed) o JOIN stems s USING (token)
),
tf AS (
  SELECT record_id, doc_name, term, count(*)::BIGINT AS tf FROM occurrences GROUP BY ALL
),
lengths AS (
  SELECT record_id, dump_file, doc_name, len(kept)::BIGINT AS doc_length FROM analysed
)
