WITH g AS (
    SELECT text, min(doc_id) AS first_doc_id, CAST(count(*) AS BIGINT) AS n_copies
    FROM doc_lines WHERE text IS NOT NULL GROUP BY text HAVING count(*) > 1
)
SELECT d.doc_id, g.first_doc_id, g.n_copies FROM doc_lines d JOIN g ON d.text = g.text
