SELECT v.resource_id, subscription_name, subscription_id, name, location,
    '1/17/2024 - 1/31/2024' AS timespan, extension_installed,
    cpu.mean AS avg_cpu, cpu.peak AS max_cpu,
    100 * used.mean / 2 ** 30
        / nullif(round_even((used.earliest + available.earliest) / 2 ** 30, 1), 0)
        AS avg_mem_percent,
    used.mean / 2 ** 30 AS avg_mem_gb, used.peak / 2 ** 30 AS max_mem_gb
FROM (SELECT *, expected = 'IaaSDiagnostics' AS windows FROM vm_states) v
LEFT JOIN vm_counters cpu ON cpu.resource_id = v.resource_id AND cpu.metric = if(windows,
    '\Processor Information(_Total)\% Processor Time', '\Processor\PercentProcessorTime')
LEFT JOIN vm_counters available ON available.resource_id = v.resource_id
    AND available.metric = if(windows, '\Memory\Available Bytes', '\Memory\AvailableMemory')
LEFT JOIN vm_counters used ON used.resource_id = v.resource_id
    AND used.metric = if(windows, '\Memory\Committed Bytes', '\Memory\UsedMemory')
