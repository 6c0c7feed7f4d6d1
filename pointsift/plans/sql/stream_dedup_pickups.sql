WITH first AS (
    SELECT *, row_number() OVER (PARTITION BY pickup_id ORDER BY received_at) AS rn
    FROM pickups
)
SELECT pickup_id, ts, received_at, lat, lon, base FROM first WHERE rn = 1
