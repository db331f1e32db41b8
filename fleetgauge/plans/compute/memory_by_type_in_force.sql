WITH fetches AS (
    SELECT account_id, href, fetched_at, max(fetch_id) AS fetch_id
    FROM instance_fetches GROUP BY ALL
)
SELECT p.account_id, instance_href, type_href, count(*) AS readings,
    avg(100 * value / memory_bytes) AS memory_avg, max(100 * value / memory_bytes) AS memory_max
FROM january_points p
ASOF JOIN fetches f
    ON p.account_id = f.account_id AND p.instance_href = f.href AND p.ts >= f.fetched_at
JOIN fetched_types USING (fetch_id)
WHERE metric = 'memory:memory-used' AND value <> 0 AND memory_bytes IS NOT NULL
GROUP BY ALL
