SELECT region, resource_id, date_trunc('hour', ts) - back * INTERVAL 1 HOUR AS window_start,
    if(min(value) >= 80, 'overloaded', 'idle') AS alert, count(*) AS samples, avg(value) AS cpu_avg
FROM (SELECT *, unnest(range(6)) AS back FROM ec2_loads)
GROUP BY region, resource_id, window_start
HAVING count(*) >= 5 AND (min(value) >= 80 OR max(value) < 5)
