WITH latest AS (
    SELECT *, row_number() OVER (PARTITION BY pickup_id ORDER BY received_at DESC) AS rn
    FROM pickups
),
pts AS (
    SELECT pickup_id AS id, lat AS x, lon AS y, ts,
           NULLIF(upper(trim(base)), '') AS base
    FROM latest
    WHERE rn = 1 AND lat IS NOT NULL AND lon IS NOT NULL AND isfinite(lat) AND isfinite(lon)
),
nbrs AS (
    SELECT a.id, CAST(count(b.id) AS BIGINT) AS n
    FROM pts a LEFT JOIN pts b
      ON a.id <> b.id
     AND (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) < CAST(0.02 AS DOUBLE) * CAST(0.02 AS DOUBLE)
    GROUP BY a.id
),
cells AS (
    SELECT id, x, y, CAST(trunc(x / (CAST(0.02 AS DOUBLE) / (2 * sqrt(2)))) AS BIGINT) - CASE WHEN x < 0 THEN 1 ELSE 0 END AS i,
           CAST(trunc(y / (CAST(0.02 AS DOUBLE) / (2 * sqrt(2)))) AS BIGINT) - CASE WHEN y < 0 THEN 1 ELSE 0 END AS j
    FROM pts
),
hist AS (
    SELECT i, j, CAST(count(*) AS BIGINT) AS size FROM cells GROUP BY ALL
),
hoods AS (
    SELECT h.i, h.j, h.size,
           CAST(sum(CASE WHEN abs(g.i - h.i) <= 1 AND abs(g.j - h.j) <= 1 THEN g.size ELSE 0 END) AS BIGINT) AS n3,
           CAST(sum(g.size) AS BIGINT) AS n7
    FROM hist h JOIN hist g
      ON g.i BETWEEN h.i - 3 AND h.i + 3 AND g.j BETWEEN h.j - 3 AND h.j + 3
    GROUP BY ALL
)
SELECT CASE WHEN n7 <= 10 THEN 'sure' WHEN n3 <= 10 THEN 'uncertain' ELSE 'inlier' END AS status, nb.n < 10 AS is_outlier, CAST(count(*) AS BIGINT) AS n_points
FROM cells c JOIN hoods USING (i, j) JOIN nbrs nb ON nb.id = c.id
GROUP BY ALL
