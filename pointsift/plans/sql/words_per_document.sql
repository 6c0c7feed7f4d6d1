SELECT doc_id,
       CAST(coalesce(len(regexp_split_to_array(text, '\r\n|[ \r\n]')), 0) AS BIGINT) AS n_words,
       CAST(coalesce(len(list_distinct(regexp_split_to_array(text, '\r\n|[ \r\n]'))), 0) AS BIGINT) AS n_distinct
FROM doc_lines
