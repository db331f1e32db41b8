SELECT region, resource_id AS workspace_id,
    (row_number() OVER (desktop ORDER BY period_start) - 1)::INT AS position,
    (count(period_start) OVER desktop)::INT AS periods,
    period_start, average, total, maximum, minimum
FROM listed_desktops LEFT JOIN desktop_periods USING (region, resource_id)
WINDOW desktop AS (PARTITION BY region, resource_id)
