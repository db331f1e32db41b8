SELECT region, resource_id AS instance_id, ts,
    (row_number() OVER (PARTITION BY region, resource_id ORDER BY ts) - 1)::INT AS position,
    average AS cpu_avg, maximum AS cpu_max
FROM current_grains JOIN listed_ec2 USING (region, resource_id)
WHERE namespace = 'AWS/EC2' AND metric = 'CPUUtilization'
