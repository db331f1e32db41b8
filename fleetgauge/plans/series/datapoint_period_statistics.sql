SELECT resource_id, metric,
    time_bucket(INTERVAL 14 DAY, ts, TIMESTAMP '2024-01-01') AS period_start,
    sum(sample_count)::BIGINT AS samples, sum(g.total) AS total,
    sum(g.total) / sum(sample_count) AS average, max(maximum) AS maximum, min(minimum) AS minimum
FROM current_grains g
WHERE namespace IN ('AWS/EC2', 'AWS/WorkSpaces') AND g.total IS NOT NULL AND sample_count > 0
GROUP BY ALL
