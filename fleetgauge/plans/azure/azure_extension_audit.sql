SELECT resource_id, name, resource_group, subscription_id, extension_installed
FROM vm_states
