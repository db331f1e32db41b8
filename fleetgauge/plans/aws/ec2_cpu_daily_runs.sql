SELECT midnight::DATE AS run_date, region, resource_id AS instance_id,
    avg(value) AS cpu_avg, max(value) AS cpu_max
FROM ec2_loads
JOIN listed_ec2 USING (region, resource_id)
JOIN generate_series(TIMESTAMP '2024-01-15', TIMESTAMP '2024-01-31', INTERVAL 1 DAY) runs(midnight)
    ON ts >= midnight - INTERVAL 14 DAY AND ts < midnight
GROUP BY ALL
