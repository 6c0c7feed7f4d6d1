WITH readings AS (
    SELECT point_id, dataset, coords,
           coords IS NOT NULL
           AND len(coords) = CASE dataset WHEN 'press_line_2' THEN 3 WHEN 'chiller_7' THEN 5
                                          WHEN 'vibe_a' THEN 2 WHEN 'spectra_x' THEN 8 END
           AND list_bool_and(list_transform(coords, lambda v: v IS NOT NULL AND isfinite(v))) AS ok
    FROM feature_points
),
kept AS (SELECT point_id, dataset, coords FROM readings WHERE coalesce(ok, false)),
nbrs AS (
    SELECT a.dataset, a.point_id, CAST(count(b.point_id) AS BIGINT) AS n
    FROM kept a LEFT JOIN kept b
      ON b.dataset = a.dataset AND b.point_id <> a.point_id
     AND list_reduce(list_prepend(0.0::DOUBLE, list_transform(list_zip(a.coords, b.coords), lambda p: (p[1] - p[2]) * (p[1] - p[2]))), lambda acc, t: acc + t) < 0.36
    GROUP BY a.dataset, a.point_id
)
SELECT dataset, point_id, n AS neighbors FROM nbrs WHERE n < 5
