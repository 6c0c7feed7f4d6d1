WITH latest AS (
    SELECT pickup_id AS id, lat AS x, lon AS y, CAST(ts AS DATE) AS day
    FROM pickups
    QUALIFY row_number() OVER (PARTITION BY pickup_id ORDER BY received_at DESC) = 1
), points AS (
    SELECT * FROM latest WHERE isfinite(x) AND isfinite(y)
), judged AS (
    SELECT * FROM points WHERE day >= (SELECT min(day) FROM points) + 7
)
SELECT p.id, p.day, count(q.id) AS neighbors
FROM judged p
LEFT JOIN points q
    ON q.day BETWEEN p.day - 7 AND p.day - 1
    AND (p.x - q.x) * (p.x - q.x) + (p.y - q.y) * (p.y - q.y) < 0.02::DOUBLE * 0.02::DOUBLE
GROUP BY p.id, p.day
HAVING count(q.id) < 10
