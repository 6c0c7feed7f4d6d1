WITH latest AS (
    SELECT *, row_number() OVER (PARTITION BY pickup_id ORDER BY received_at DESC) AS rn
    FROM pickups
)
SELECT pickup_id, ts, received_at, lat, lon, base FROM latest WHERE rn = 1
