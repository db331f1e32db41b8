SELECT namespace, ts::DATE AS day,
    CASE WHEN value IS NULL THEN 'null_value'
        WHEN ts > received_at THEN 'future_time'
        WHEN metric = 'CPUUtilization' AND (value < 0 OR value > 100) THEN 'out_of_range'
        WHEN metric = 'UserConnected' AND value NOT IN (0, 1) THEN 'out_of_range'
        ELSE 'accepted' END AS outcome,
    count(*) AS samples, count(DISTINCT resource_id) AS resources
FROM distinct_samples
GROUP BY ALL
