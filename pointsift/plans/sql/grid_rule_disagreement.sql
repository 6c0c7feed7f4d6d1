WITH vpts AS (
    SELECT point_id AS id, coords[1] AS x, coords[2] AS y FROM feature_points
    WHERE dataset = 'vibe_a' AND coords IS NOT NULL AND len(coords) = 2
      AND list_bool_and(list_transform(coords, lambda v: v IS NOT NULL AND isfinite(v)))
),
cs AS (
    SELECT id, CAST(trunc(x / (CAST(0.6 AS DOUBLE) / (2 * sqrt(2)))) AS BIGINT) - CASE WHEN x < 0 THEN 1 ELSE 0 END AS i,
           CAST(trunc(y / (CAST(0.6 AS DOUBLE) / (2 * sqrt(2)))) AS BIGINT) - CASE WHEN y < 0 THEN 1 ELSE 0 END AS j
    FROM vpts
),
ct AS (
    SELECT id, CAST(trunc(x / (CAST(0.6 AS DOUBLE) / (2 * sqrt(2)))) AS BIGINT) AS i, CAST(trunc(y / (CAST(0.6 AS DOUBLE) / (2 * sqrt(2)))) AS BIGINT) AS j
    FROM vpts
),
hs AS (SELECT i, j, count(*) AS size FROM cs GROUP BY ALL),
ht AS (SELECT i, j, count(*) AS size FROM ct GROUP BY ALL),
ns AS (
    SELECT h.i, h.j,
           sum(CASE WHEN abs(g.i - h.i) <= 1 AND abs(g.j - h.j) <= 1 THEN g.size ELSE 0 END) AS n3, sum(g.size) AS n7
    FROM hs h JOIN hs g ON g.i BETWEEN h.i - 3 AND h.i + 3 AND g.j BETWEEN h.j - 3 AND h.j + 3 GROUP BY ALL
),
nt AS (
    SELECT h.i, h.j,
           sum(CASE WHEN abs(g.i - h.i) <= 1 AND abs(g.j - h.j) <= 1 THEN g.size ELSE 0 END) AS n3, sum(g.size) AS n7
    FROM ht h JOIN ht g ON g.i BETWEEN h.i - 3 AND h.i + 3 AND g.j BETWEEN h.j - 3 AND h.j + 3 GROUP BY ALL
),
st AS (
    SELECT cs.id,
           CASE WHEN ns.n7 <= 5 THEN 'sure' WHEN ns.n3 <= 5 THEN 'uncertain' ELSE 'inlier' END AS status_shift,
           CASE WHEN nt.n7 <= 5 THEN 'sure' WHEN nt.n3 <= 5 THEN 'uncertain' ELSE 'inlier' END AS status_truncate
    FROM cs JOIN ns USING (i, j) JOIN ct ON ct.id = cs.id JOIN nt ON nt.i = ct.i AND nt.j = ct.j
)
SELECT id, status_shift, status_truncate FROM st WHERE status_shift <> status_truncate
