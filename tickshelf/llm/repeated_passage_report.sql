WITH split AS (
  SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
  SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS position
  FROM split
), windows AS (
  SELECT *, md5(array_to_string(list(word) OVER (
    PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING), ' ')) AS content
  FROM words
), judged AS (
  SELECT *, position + 49 <= n_words AND min(doc_id) OVER (PARTITION BY content) < doc_id AS repeated
  FROM windows
), covered AS (
  SELECT doc_id, position, word, bool_or(repeated) OVER (
    PARTITION BY doc_id ORDER BY position ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS removed
  FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
  sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT removed), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN covered USING (doc_id) GROUP BY doc_id
