SELECT *, coalesce(round(cpu_avg, 6) < 5 AND cpu_max < 20, false) AS idle
FROM (
    SELECT 'agent' AS source, account_id::VARCHAR AS scope, instance_href AS machine,
        count(*) AS readings, 100 - avg(value) AS cpu_avg, 100 - min(value) AS cpu_max
    FROM january_points
    WHERE metric = 'cpu-0:cpu-idle' AND value <> 0 AND ts >= '2024-01-17'
    GROUP BY ALL
    UNION ALL
    SELECT 'azure', region, resource_id, count(*), avg(coalesce(average, 0)), max(maximum)
    FROM current_grains
    WHERE namespace = 'Azure/Guest' AND metric ILIKE '%processor%'
        AND ts >= '2024-01-17' AND ts < '2024-01-31'
    GROUP BY ALL
    UNION ALL
    SELECT 'ec2', region, resource_id, count(*), avg(value), max(value)
    FROM ec2_loads
    WHERE ts >= '2024-01-17' AND ts < '2024-01-31'
    GROUP BY ALL
)
