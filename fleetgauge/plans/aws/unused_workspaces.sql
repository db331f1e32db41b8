SELECT region, resource_id AS workspace_id, count(*) FILTER (ts >= '2024-01-17') AS samples,
    if(samples = 0, 'no_data', 'not_connected') AS reason,
    max(ts) FILTER (value > 0 AND ts < '2024-01-17') AS last_connected
FROM listed_desktops
LEFT JOIN (FROM desktop_use WHERE ts < '2024-01-31') USING (region, resource_id)
GROUP BY region, resource_id
HAVING count(*) FILTER (value > 0 AND ts >= '2024-01-17') = 0
