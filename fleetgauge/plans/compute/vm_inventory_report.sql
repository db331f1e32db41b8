SELECT account_id, href, account_name, cloud_account_id, cloud, name, resource_uid,
    coalesce(array_to_string(private_ip_addresses, ' '), '') AS private_ips,
    coalesce(array_to_string(public_ip_addresses, ' '), '') AS public_ips,
    CASE WHEN provider = 'azurerm'
        THEN coalesce(cloud_specific_attributes['root_volume_type_uid'], '') <> ''
    END AS arm_managed_disks,
    coalesce(len([a FOR a IN volume_attachments IF a IS NOT NULL
        AND provider || ' ' || coalesce(lower(a.device_id), '') NOT IN (
            'azurerm osdisk', 'google persistent-disk-0', 'aws /dev/sda1', 'ec2 /dev/sda1')
    ]), 0) AS attached_disks,
    state, os_platform,
    cloud_specific_attributes['resource_group'] AS resource_group,
    cloud_specific_attributes['availability_set'] AS availability_set,
    concat('"', array_to_string(tag_names, '","'), '"') AS tags
FROM scoped_instances LEFT JOIN tag_lists USING (account_id, href)
