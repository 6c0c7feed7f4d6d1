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
cells AS (
    SELECT file_name, id, x, y, CAST(trunc(x / (CAST(0.02 AS DOUBLE) / (2 * sqrt(2)))) AS BIGINT) - CASE WHEN x < 0 THEN 1 ELSE 0 END AS i,
           CAST(trunc(y / (CAST(0.02 AS DOUBLE) / (2 * sqrt(2)))) AS BIGINT) - CASE WHEN y < 0 THEN 1 ELSE 0 END AS j
    FROM fpts
),
hist AS (
    SELECT file_name, i, j, CAST(count(*) AS BIGINT) AS size FROM cells GROUP BY ALL
),
hoods AS (
    SELECT h.file_name, h.i, h.j, h.size,
           CAST(sum(CASE WHEN abs(g.i - h.i) <= 1 AND abs(g.j - h.j) <= 1 THEN g.size ELSE 0 END) AS BIGINT) AS n3,
           CAST(sum(g.size) AS BIGINT) AS n7
    FROM hist h JOIN hist g
      ON g.i BETWEEN h.i - 3 AND h.i + 3 AND g.j BETWEEN h.j - 3 AND h.j + 3 AND g.file_name IS NOT DISTINCT FROM h.file_name
    GROUP BY ALL
),
ranked AS (
    SELECT file_name, CAST(row_number() OVER (PARTITION BY file_name ORDER BY size, i, j) AS INTEGER) AS rank, i, j, size
    FROM hist
)
SELECT * FROM ranked WHERE rank <= 5
