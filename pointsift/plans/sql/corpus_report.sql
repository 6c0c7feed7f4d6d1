WITH words AS (
    SELECT doc_id, file_name, unnest(regexp_split_to_array(text, '\r\n|[ \r\n]')) AS word
    FROM doc_lines
),
v AS (SELECT DISTINCT word FROM words)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM doc_lines) AS n_documents,
       (SELECT CAST(count(*) AS BIGINT) FROM v) AS n_distinct_words,
       (SELECT CAST(sum(length(word)) AS DOUBLE) / count(*) FROM v) AS avg_word_length
