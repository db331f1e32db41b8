SELECT grain, resource_id, metric,
    if(grain = 'PT1M', date_trunc('minute', s.ts), date_trunc('hour', s.ts)) AS ts,
    count(*) AS samples, avg(value) AS average, sum(value) AS total,
    max(value) AS maximum, min(value) AS minimum
FROM (SELECT *, unnest(['PT1M', 'PT1H']) AS grain FROM valued_samples) s
WHERE namespace = 'Azure/Guest'
GROUP BY ALL
