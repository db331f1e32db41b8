WITH spans AS (
    SELECT *, lead(fetched_at, 1, TIMESTAMP '2024-01-31') OVER (
        PARTITION BY account_id, href ORDER BY fetched_at, fetch_id) AS replaced_at
    FROM instance_fetches LEFT JOIN fetched_types USING (fetch_id)
), pieces AS (
    SELECT *, coalesce(cpu_count > 0 AND memory_bytes IS NOT NULL, false) AS sized,
        (epoch_us(least(replaced_at, midnight + INTERVAL 1 DAY))
            - epoch_us(greatest(fetched_at, midnight))) / 3600e6 AS ran
    FROM spans, range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-31', INTERVAL 1 DAY) t(midnight)
    WHERE lower(state) = 'operational'
)
SELECT account_id, cloud_href, midnight::DATE AS day, count(DISTINCT href) AS instances,
    sum(ran) AS hours,
    coalesce(sum(ran * cpu_count) FILTER (sized), 0) AS core_hours,
    coalesce(sum(ran * memory_bytes / 2 ** 30) FILTER (sized), 0) AS gib_hours,
    coalesce(sum(ran) FILTER (NOT sized), 0) AS unsized_hours
FROM pieces
WHERE ran > 0
GROUP BY ALL
