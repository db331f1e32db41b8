SELECT resource_id, name, resource_group, subscription_id,
    if(running, 'reboot', 'powered_off') AS action, expected AS extension
FROM vm_states
WHERE NOT (running AND extension_installed)
