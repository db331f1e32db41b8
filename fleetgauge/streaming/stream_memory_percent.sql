SELECT *, 100 * used_bytes / nullif(used_bytes + available_bytes, 0) AS used_percent
FROM (
    SELECT resource_id, date_trunc('minute', s.ts) AS ts,
        avg(value) FILTER (metric IN ('\Memory\Committed Bytes', '\Memory\UsedMemory'))
            AS used_bytes,
        avg(value) FILTER (metric IN ('\Memory\Available Bytes', '\Memory\AvailableMemory'))
            AS available_bytes
    FROM valued_samples s WHERE namespace = 'Azure/Guest' GROUP BY ALL
)
WHERE used_bytes IS NOT NULL AND available_bytes IS NOT NULL
