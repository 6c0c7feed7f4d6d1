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
cells AS (
    SELECT id, x, y, CAST(trunc(x / (CAST(0.02 AS DOUBLE) / (2 * sqrt(2)))) AS BIGINT) - CASE WHEN x < 0 THEN 1 ELSE 0 END AS i,
           CAST(trunc(y / (CAST(0.02 AS DOUBLE) / (2 * sqrt(2)))) AS BIGINT) - CASE WHEN y < 0 THEN 1 ELSE 0 END AS j
    FROM pts
)
SELECT id, i, j FROM cells
