SELECT
    CASE grouping(org_id, account_id, cloud_href)
        WHEN 0 THEN 'cloud' WHEN 1 THEN 'account' WHEN 3 THEN 'organization' ELSE 'total'
    END AS level,
    org_id, account_id, cloud_href,
    count(*) AS instances, count(mean) AS measured,
    avg(100 - mean) AS cpu_avg, max(100 - lowest) AS cpu_max
FROM scoped_instances
LEFT JOIN (FROM reported_figures WHERE metric = 'cpu-0:cpu-idle') USING (account_id, href)
GROUP BY ROLLUP (org_id, account_id, cloud_href)
HAVING count(*) > 0
