SELECT run_id,
       reason IS NULL AS valid, reason
FROM (
    SELECT run_id,
           CASE WHEN target IS NULL OR target NOT IN ('pickups', 'press_line_2', 'chiller_7', 'vibe_a', 'spectra_x') THEN 'target'
                WHEN radius IS NULL OR isnan(radius) OR NOT isfinite(radius) OR radius <= 0 THEN 'radius'
                WHEN min_neighbors IS NULL OR min_neighbors < 0 THEN 'min_neighbors'
                WHEN k IS NULL OR k < 0 THEN 'k'
                WHEN partitions IS NULL OR partitions < 1 THEN 'partitions'
                WHEN rule IS NULL OR rule NOT IN ('shift', 'truncate') THEN 'rule'
                WHEN exact_limit IS NOT NULL AND exact_limit < 0 THEN 'exact_limit'
           END AS reason
    FROM outlier_runs
)
