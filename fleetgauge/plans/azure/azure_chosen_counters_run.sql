WITH cpu AS (
    SELECT resource_id, metric AS cpu_counter, mean AS avg_cpu, peak AS max_cpu
    FROM vm_states JOIN vm_counters USING (resource_id)
    JOIN (VALUES
        ('IaaSDiagnostics', '\Processor Information(_Total)\% Processor Time', 1),
        ('IaaSDiagnostics', '\Processor(_Total)\% Processor Time', 2),
        ('LinuxDiagnostic', '\Processor\PercentProcessorTime', 1)
    ) AS preferences(expected, metric, preference) USING (expected, metric)
    QUALIFY preference = min(preference) OVER (PARTITION BY resource_id)
)
SELECT resource_id, subscription_id,
    CASE WHEN extension_installed THEN 'monitored' WHEN running THEN 'reboot'
        ELSE 'powered_off' END AS action,
    cpu_counter, avg_cpu, max_cpu,
    max(mean / 2 ** 30) FILTER (metric = CASE expected
        WHEN 'IaaSDiagnostics' THEN '\Memory\Committed Bytes' ELSE '\Memory\UsedMemory' END)
        AS avg_mem_gb,
    max(mean) FILTER (metric = '\NetworkInterface\PacketsTransmitted') AS avg_packets_sent,
    max(mean) FILTER (metric = '\NetworkInterface\PacketsReceived') AS avg_packets_received
FROM vm_states LEFT JOIN cpu USING (resource_id) LEFT JOIN vm_counters USING (resource_id)
GROUP BY ALL
