SELECT account_id, href, account_name, cloud_account_id, cloud, name, resource_uid,
    coalesce(nullif(type_name, ''), 'Unknown') AS instance_type,
    100 - idle.lowest AS cpu_max,
    100 - idle.mean AS cpu_avg,
    100 * used.highest / memory_bytes AS memory_max,
    100 * used.mean / memory_bytes AS memory_avg,
    greatest(idle.readings, if(memory_bytes IS NULL, 0, used.readings), 0) / 4320 AS coverage_days
FROM scoped_instances
LEFT JOIN fetched_types USING (fetch_id)
LEFT JOIN (FROM reported_figures WHERE metric = 'cpu-0:cpu-idle') idle USING (account_id, href)
LEFT JOIN (FROM reported_figures WHERE metric = 'memory:memory-used') used USING (account_id, href)
