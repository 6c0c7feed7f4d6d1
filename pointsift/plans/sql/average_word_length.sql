WITH words AS (
    SELECT doc_id, file_name, unnest(regexp_split_to_array(text, '\r\n|[ \r\n]')) AS word
    FROM doc_lines
),
v AS (SELECT DISTINCT word FROM words)
SELECT CAST(sum(length(word)) AS DOUBLE) / count(*) AS avg_word_length FROM v
