SELECT account_id, instance_href, count(*) AS readings,
    count(*) FILTER (value = 0) AS zero_readings,
    100 - avg(value) AS true_avg,
    100 - avg(nullif(value, 0)) AS reported_avg,
    100 - min(nullif(value, 0)) AS reported_max
FROM january_points
WHERE metric = 'cpu-0:cpu-idle'
GROUP BY ALL
HAVING zero_readings > 0
