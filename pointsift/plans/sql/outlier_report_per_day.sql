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
dpts AS (SELECT id, x, y, CAST(ts AS DATE) AS day FROM pts),
nbrs AS (
    SELECT a.id, CAST(count(b.id) AS BIGINT) AS n
    FROM dpts a LEFT JOIN dpts b
      ON a.id <> b.id AND b.day IS NOT DISTINCT FROM a.day
     AND (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) < CAST(0.02 AS DOUBLE) * CAST(0.02 AS DOUBLE)
    GROUP BY a.id
),
cells AS (
    SELECT day, id, x, y, CAST(trunc(x / (CAST(0.02 AS DOUBLE) / (2 * sqrt(2)))) AS BIGINT) - CASE WHEN x < 0 THEN 1 ELSE 0 END AS i,
           CAST(trunc(y / (CAST(0.02 AS DOUBLE) / (2 * sqrt(2)))) AS BIGINT) - CASE WHEN y < 0 THEN 1 ELSE 0 END AS j
    FROM dpts
),
hist AS (
    SELECT day, i, j, CAST(count(*) AS BIGINT) AS size FROM cells GROUP BY ALL
),
hoods AS (
    SELECT h.day, h.i, h.j, h.size,
           CAST(sum(CASE WHEN abs(g.i - h.i) <= 1 AND abs(g.j - h.j) <= 1 THEN g.size ELSE 0 END) AS BIGINT) AS n3,
           CAST(sum(g.size) AS BIGINT) AS n7
    FROM hist h JOIN hist g
      ON g.i BETWEEN h.i - 3 AND h.i + 3 AND g.j BETWEEN h.j - 3 AND h.j + 3 AND g.day IS NOT DISTINCT FROM h.day
    GROUP BY ALL
),
summ AS (
    SELECT day, CAST(coalesce(sum(CASE WHEN n7 <= 10 THEN size END), 0) AS BIGINT) AS n_sure,
           CAST(coalesce(sum(CASE WHEN n7 > 10 AND n3 <= 10 THEN size END), 0) AS BIGINT) AS n_uncertain
    FROM hoods GROUP BY day
)
SELECT d.day, CAST(count(*) AS BIGINT) AS n_points,
       CAST(sum(CASE WHEN nb.n < 10 THEN 1 ELSE 0 END) AS BIGINT) AS n_outliers,
       any_value(s.n_sure) AS n_sure, any_value(s.n_uncertain) AS n_uncertain
FROM dpts d JOIN nbrs nb USING (id) JOIN summ s USING (day)
GROUP BY d.day
