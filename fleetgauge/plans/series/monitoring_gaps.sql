SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 3600e6 AS gap_hours
FROM (
    SELECT resource_id, lag(ts) OVER (PARTITION BY resource_id ORDER BY ts) AS gap_start,
        ts AS gap_end
    FROM valued_samples
)
WHERE gap_end > gap_start + INTERVAL 24 HOUR
