SELECT resource_id, metric, date_trunc('minute', s.ts) AS ts, count(*) AS samples,
    avg(value) AS average, sum(value) AS total, max(value) AS maximum, min(value) AS minimum
FROM valued_samples s
WHERE namespace = 'Azure/Guest'
GROUP BY ALL
