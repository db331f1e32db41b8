SELECT account_id, instance_href, metric,
    CASE WHEN ts < '2024-01-17' THEN 'daily' ELSE 'raw' END AS tier,
    count(*) AS points, count(DISTINCT ts::DATE) AS days, count(nullif(value, 0)) AS readings,
    avg(nullif(value, 0)) AS average, min(nullif(value, 0)) AS minimum,
    max(nullif(value, 0)) AS maximum
FROM agent_points
GROUP BY ALL
