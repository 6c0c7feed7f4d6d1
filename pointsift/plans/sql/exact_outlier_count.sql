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
)
SELECT CAST(count(*) AS BIGINT) AS n_outliers FROM nbrs WHERE n < 10
