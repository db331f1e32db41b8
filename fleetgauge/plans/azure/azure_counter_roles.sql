WITH preferences(expected, role, rank, metric) AS (VALUES
    ('IaaSDiagnostics', 'cpu', 1, '\Processor Information(_Total)\% Processor Time'),
    ('IaaSDiagnostics', 'cpu', 2, '\Processor(_Total)\% Processor Time'),
    ('IaaSDiagnostics', 'available_memory', 1, '\Memory\Available Bytes'),
    ('IaaSDiagnostics', 'used_memory', 1, '\Memory\Committed Bytes'),
    ('LinuxDiagnostic', 'cpu', 1, '\Processor\PercentProcessorTime'),
    ('LinuxDiagnostic', 'available_memory', 1, '\Memory\AvailableMemory'),
    ('LinuxDiagnostic', 'used_memory', 1, '\Memory\UsedMemory')
), reported AS (
    SELECT resource_id, role, metric, rank, mean, peak
    FROM vm_states JOIN vm_counters USING (resource_id) JOIN preferences USING (expected, metric)
    QUALIFY rank = min(rank) OVER (PARTITION BY resource_id, role)
)
SELECT resource_id, subscription_id,
    CASE expected WHEN 'IaaSDiagnostics' THEN 'windows' ELSE 'linux' END AS os,
    role, metric AS counter, rank, mean, peak
FROM vm_states
JOIN (SELECT DISTINCT expected, role FROM preferences) USING (expected)
LEFT JOIN reported USING (resource_id, role)
WHERE extension_installed
