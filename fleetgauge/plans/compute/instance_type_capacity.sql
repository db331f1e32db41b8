WITH in_use AS (
    SELECT account_id, type_href AS href, count(*) AS n
    FROM current_instances JOIN fetched_types USING (fetch_id) GROUP BY ALL
)
SELECT account_id, href, name, memory_bytes, coalesce(n, 0) AS instances,
    coalesce(n, 0) * cpu_count AS total_cores, coalesce(n, 0) * memory_bytes / 2 ** 30 AS total_gib
FROM catalog_entries LEFT JOIN in_use USING (account_id, href)
WHERE kind = 'instance_type'
