WITH runs AS (
    SELECT step, TIMESTAMP '2024-01-03' + step * INTERVAL 7 DAY AS run FROM range(5) t(step)
), sightings AS (
    SELECT 'unattached_volume' AS kind, account_id, href, step, run,
        arg_max(is_unattached, fetch_id) AS found
    FROM volume_fetches JOIN runs ON fetched_at < run
    GROUP BY ALL
    UNION ALL
    SELECT 'idle_instance', account_id, instance_href, step, run,
        min(value) > 80 AND round(avg(value), 6) > 95
    FROM agent_points JOIN runs ON ts >= run - INTERVAL 14 DAY AND ts < run
    WHERE metric = 'cpu-0:cpu-idle' AND value <> 0
    GROUP BY ALL
), series AS (
    SELECT kind, account_id, href, min(run) AS opened_at, count(*)::INTEGER AS length,
        max(step) + 1 AS step
    FROM (
        SELECT *,
            step - row_number() OVER (PARTITION BY kind, account_id, href ORDER BY step) AS gap
        FROM sightings WHERE found)
    GROUP BY kind, account_id, href, gap
)
SELECT kind, account_id, href, opened_at, runs.run AS closed_at, length AS runs,
    CASE WHEN runs.run IS NULL THEN 'open'
        WHEN kind = 'idle_instance' AND found IS NULL THEN 'unmeasured'
        ELSE 'resolved' END AS status
FROM series LEFT JOIN runs USING (step) LEFT JOIN sightings USING (kind, account_id, href, step)
