WITH words AS (
    SELECT doc_id, file_name, unnest(regexp_split_to_array(text, '\r\n|[ \r\n]')) AS word
    FROM doc_lines
)
SELECT doc_id, word, CAST(count(*) AS BIGINT) AS tf FROM words GROUP BY ALL
