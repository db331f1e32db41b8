SELECT p.account_id, instance_href, ts::DATE AS day, name, count(*) AS readings,
    100 - avg(value) AS cpu_avg, 100 - min(value) AS cpu_max
FROM agent_points p
JOIN current_instances i ON i.account_id = p.account_id AND i.href = p.instance_href
WHERE metric = 'cpu-0:cpu-idle' AND value <> 0 AND list_contains(advertised, metric)
GROUP BY ALL
