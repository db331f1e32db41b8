SELECT resource_id, name, resource_group, subscription_id,
    if(running, 'reboot', 'powered_off') AS action
FROM vm_states
WHERE NOT extension_installed
