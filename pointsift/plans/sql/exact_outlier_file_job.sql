WITH parts AS (
    SELECT line_id, file_name, line_no, line,
           trim(line, ' ' || chr(9) || chr(13)) AS t,
           string_split(trim(line, ' ' || chr(9) || chr(13)), ',') AS f
    FROM point_lines
),
fields AS (
    SELECT *, trim(f[1], ' ' || chr(9) || chr(13)) AS a, trim(f[2], ' ' || chr(9) || chr(13)) AS b FROM parts
),
parsed AS (
    SELECT line_id, file_name, line_no, line,
           CASE WHEN t = '' THEN 'blank'
                WHEN len(f) <> 2 THEN 'fields'
                WHEN NOT (regexp_full_match(a, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND regexp_full_match(b, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                          AND coalesce(isfinite(TRY_CAST(a AS DOUBLE)), false)
                          AND coalesce(isfinite(TRY_CAST(b AS DOUBLE)), false)) THEN 'number'
           END AS reason,
           TRY_CAST(a AS DOUBLE) AS x, TRY_CAST(b AS DOUBLE) AS y
    FROM fields
),
files AS (
    SELECT file_name, CAST(count(*) AS BIGINT) AS n_lines,
           CAST(sum(CASE WHEN reason = 'blank' THEN 1 ELSE 0 END) AS BIGINT) AS n_blank,
           CAST(sum(CASE WHEN reason IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_malformed,
           min(CASE WHEN reason IS NOT NULL THEN line_no END) AS first_bad_line_no
    FROM parsed GROUP BY file_name
),
fpts AS (
    SELECT p.line_id AS id, p.file_name, p.line_no, p.x, p.y
    FROM parsed p JOIN files USING (file_name) WHERE files.n_malformed = 0
),
nbrs AS (
    SELECT a.id, CAST(count(b.id) AS BIGINT) AS n
    FROM fpts a LEFT JOIN fpts b
      ON a.id <> b.id AND b.file_name IS NOT DISTINCT FROM a.file_name
     AND (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) < CAST(0.02 AS DOUBLE) * CAST(0.02 AS DOUBLE)
    GROUP BY a.id
),
counts AS (
    SELECT file_name, CAST(count(*) AS BIGINT) AS n_points,
           CAST(sum(CASE WHEN n < 10 THEN 1 ELSE 0 END) AS BIGINT) AS n_outliers,
           min(CASE WHEN n < 10 THEN n END) AS min_neighbors_seen
    FROM fpts JOIN nbrs USING (id) GROUP BY file_name
)
SELECT f.file_name, f.n_malformed = 0 AS valid, f.first_bad_line_no, c.n_points, c.n_outliers, c.min_neighbors_seen
FROM files f LEFT JOIN counts c USING (file_name)
