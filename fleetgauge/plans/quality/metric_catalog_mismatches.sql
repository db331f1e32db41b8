SELECT account_id, href, metric, if(n IS NULL, 'no_data', 'not_advertised') AS problem,
    coalesce(n, 0) AS points
FROM (SELECT *, unnest(['cpu-0:cpu-idle', 'memory:memory-used']) AS metric FROM current_instances)
LEFT JOIN (
    SELECT account_id, instance_href AS href, metric, count(*) AS n FROM january_points GROUP BY ALL
) USING (account_id, href, metric)
WHERE list_contains(advertised, metric) = (n IS NULL)
