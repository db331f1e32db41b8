WITH measured AS (
    SELECT DISTINCT fetch_id, account_id, instance_href, metric,
        window_start AT TIME ZONE 'UTC' AS started,
        greatest(list_max([len(v.points) FOR v IN variables_data]) - 1, 0) AS steps
    FROM monitoring_data
)
SELECT metric, (started + steps * INTERVAL 20 SECOND)::DATE AS day, count(*) AS fetches,
    min(started) AS first_start, max(started + steps * INTERVAL 20 SECOND) AS last_end
FROM measured
GROUP BY ALL
