SELECT subscription_id, count(*) AS vms,
    count(*) FILTER (NOT extension_installed) AS without_extension,
    count(*) FILTER (NOT extension_installed AND running) AS reboot,
    count(*) FILTER (NOT extension_installed AND NOT running) AS powered_off
FROM vm_states
GROUP BY ALL
