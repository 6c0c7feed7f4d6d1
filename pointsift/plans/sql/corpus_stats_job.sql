WITH words AS (
    SELECT doc_id, file_name, unnest(regexp_split_to_array(text, '\r\n|[ \r\n]')) AS word
    FROM doc_lines
),
v AS (SELECT DISTINCT file_name, word FROM words),
s AS (SELECT file_name, CAST(count(*) AS BIGINT) AS n_distinct_words,
             CAST(sum(length(word)) AS DOUBLE) / count(*) AS avg_word_length FROM v GROUP BY file_name),
d AS (SELECT file_name, CAST(count(*) AS BIGINT) AS n_documents FROM doc_lines GROUP BY file_name)
SELECT d.file_name, d.n_documents, CAST(coalesce(s.n_distinct_words, 0) AS BIGINT) AS n_distinct_words, s.avg_word_length
FROM d LEFT JOIN s ON s.file_name IS NOT DISTINCT FROM d.file_name
