SELECT region, resource_id AS workspace_id, period_start, average, total, maximum, minimum
FROM listed_desktops LEFT JOIN desktop_periods USING (region, resource_id)
WHERE region = 'us-east-1'
QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY period_start) = 1
