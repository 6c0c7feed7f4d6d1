WITH words AS (
    SELECT doc_id, file_name, unnest(regexp_split_to_array(text, '\r\n|[ \r\n]')) AS word
    FROM doc_lines
)
SELECT CAST(count(DISTINCT word) AS BIGINT) AS n_distinct_words FROM words
