SELECT account_id, instance_href, count(*) AS readings,
    if(min(gib) = max(gib), 0, regr_slope(gib, days_from_march)) AS gib_per_day,
    regr_intercept(gib, days_from_march) AS projected_gib
FROM (
    SELECT *, value / 2 ** 30 AS gib,
        (epoch(ts) - epoch(TIMESTAMP '2024-03-01')) / 86400 AS days_from_march
    FROM january_points WHERE metric = 'memory:memory-used' AND value <> 0
)
GROUP BY account_id, instance_href
HAVING count(DISTINCT ts::DATE) >= 3
