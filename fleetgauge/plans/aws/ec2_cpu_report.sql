SELECT region, resource_id AS instance_id, avg(value) AS cpu_avg, max(value) AS cpu_max
FROM ec2_loads JOIN listed_ec2 USING (region, resource_id)
WHERE ts >= '2024-01-17' AND ts < '2024-01-31'
GROUP BY ALL
