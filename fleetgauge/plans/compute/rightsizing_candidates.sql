WITH peaks AS (
    SELECT account_id, instance_href AS href,
        min(value) FILTER (metric = 'cpu-0:cpu-idle') AS least_idle,
        max(value) FILTER (metric = 'memory:memory-used') AS needed_bytes
    FROM january_points GROUP BY ALL
), needs AS (
    SELECT *, cpu_count * (100 - least_idle) / 100 AS needed_cores
    FROM current_instances JOIN fetched_types USING (fetch_id) JOIN peaks USING (account_id, href)
)
SELECT n.account_id, n.href, n.type_href AS present_type, c.href AS suggested_type,
    needed_cores, needed_bytes, n.cpu_count - c.cpu_count AS cores_saved,
    (n.memory_bytes - c.memory_bytes) / 2 ** 30 AS gib_saved
FROM needs n
JOIN catalog_entries c ON c.account_id = n.account_id AND c.cloud_href = n.cloud_href
WHERE c.kind = 'instance_type' AND c.cpu_count > 0
    AND c.cpu_count BETWEEN needed_cores AND n.cpu_count
    AND c.memory_bytes BETWEEN needed_bytes AND n.memory_bytes
    AND (c.cpu_count < n.cpu_count OR c.memory_bytes < n.memory_bytes)
QUALIFY row_number() OVER (
    PARTITION BY n.account_id, n.href ORDER BY c.memory_bytes, c.cpu_count, c.href) = 1
