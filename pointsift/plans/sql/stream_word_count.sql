WITH words AS (
    SELECT doc_id, file_name, unnest(regexp_split_to_array(text, '\r\n|[ \r\n]')) AS word
    FROM doc_lines
)
SELECT word, CAST(count(*) AS BIGINT) AS n FROM words GROUP BY word
