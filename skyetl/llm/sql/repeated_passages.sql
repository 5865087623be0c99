WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS line, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT line, doc_id, len(words) AS n_words, unnest(range(len(words))) AS place, unnest(words) AS word
    FROM docs
), windows AS (
    SELECT *, CASE WHEN place + 50 <= n_words THEN
        string_agg(word, ' ') OVER (PARTITION BY line ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    END AS passage
    FROM words
), judged AS (
    SELECT line, place, word,
        coalesce(passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id, false) AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY line ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM judged
), kept AS (
    SELECT line, count(*) FILTER (removed) AS n_removed, string_agg(word, ' ' ORDER BY place) FILTER (NOT removed) AS text
    FROM covered
    GROUP BY line
)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0) AS n_removed, sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (line)
