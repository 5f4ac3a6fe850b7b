-- Term frequencies of analysed free texts, for DuckDB; follows
-- text_analysis.sql and porter_stem.sql.
t_tf AS (
  SELECT o.doc_key, o.doc_name, s.term, count(*)::BIGINT AS tf
  FROM (SELECT doc_key, doc_name, unnest(kept) AS token FROM t_kept) o JOIN stems s USING (token)
  GROUP BY ALL
)
