SELECT resource_id, subscription_id, name, extension_installed,
    max(mean) FILTER (metric = '\NetworkInterface\PacketsTransmitted') AS avg_packets_sent,
    max(mean) FILTER (metric = '\NetworkInterface\PacketsReceived') AS avg_packets_received,
    max(mean) FILTER (metric = '\Spooler(_Total)\Avg. Backlog') AS avg_backlog
FROM vm_states LEFT JOIN vm_counters USING (resource_id)
GROUP BY ALL
