SELECT account_id, instance_href, readings,
    loads[ceil(50 * readings / 100)::BIGINT] AS p50,
    loads[ceil(95 * readings / 100)::BIGINT] AS p95,
    loads[ceil(99 * readings / 100)::BIGINT] AS p99
FROM (
    SELECT account_id, instance_href, count(*) AS readings, list_sort(list(100 - value)) AS loads
    FROM january_points WHERE metric = 'cpu-0:cpu-idle' GROUP BY ALL
)
