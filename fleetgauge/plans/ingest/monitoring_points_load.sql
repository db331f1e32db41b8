SELECT account_id, instance_href, metric, ts::DATE AS day, count(*) AS points,
    count(*) FILTER (value = 0) AS zero_points, sum(value) AS total,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM agent_points
GROUP BY ALL
