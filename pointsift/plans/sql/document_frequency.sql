WITH words AS (
    SELECT doc_id, file_name, unnest(regexp_split_to_array(text, '\r\n|[ \r\n]')) AS word
    FROM doc_lines
),
d AS (SELECT DISTINCT doc_id, word FROM words)
SELECT word, CAST(count(*) AS BIGINT) AS n_docs FROM d GROUP BY word
