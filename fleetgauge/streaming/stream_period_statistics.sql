SELECT region, resource_id, metric,
    time_bucket(INTERVAL 14 DAY, ts, TIMESTAMP '2024-01-01') AS period_start, count(*) AS samples,
    avg(value) AS average, sum(value) AS total, max(value) AS maximum, min(value) AS minimum
FROM valued_samples
WHERE namespace IN ('AWS/EC2', 'AWS/WorkSpaces') AND ts >= '2024-01-01'
GROUP BY ALL
