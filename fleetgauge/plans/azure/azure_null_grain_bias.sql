SELECT resource_id, metric,
    CASE WHEN metric ILIKE '%processor%' THEN 'cpu'
        WHEN metric ILIKE '%memory%' AND metric ILIKE '%available%' THEN 'available_memory'
        WHEN metric ILIKE '%memory%' THEN 'used_memory' ELSE 'other' END AS role,
    count(*) AS grains, count(*) - count(average) AS null_grains,
    coalesce(sum(average), 0) / count(*) AS reported_mean, avg(average) AS measured_mean
FROM current_grains
WHERE namespace = 'Azure/Guest' AND ts >= '2024-01-17 12:00:00' AND ts < '2024-01-31 12:00:00'
GROUP BY ALL
