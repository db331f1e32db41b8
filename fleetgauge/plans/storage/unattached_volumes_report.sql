WITH classified AS (
    SELECT v.*, CASE
        WHEN provider = 'azurerm' AND group_link IS NOT NULL AND group_href IS NULL
            THEN ['Unmanaged', 'ERROR', placement_group.name, 'Unknown']
        WHEN provider = 'azurerm' AND group_link IS NOT NULL
            THEN ['Unmanaged', group_attributes['account_type'], placement_group.name,
                group_attributes['Resource Group']]
        WHEN provider = 'azurerm' AND type_link IS NOT NULL
            THEN ['Managed', t.name, 'N/A', 'Unknown']
        WHEN provider = 'azurerm' THEN ['Unknown', 'Unknown', 'Unknown', 'Unknown']
        WHEN provider = 'azure' THEN
            ['Unmanaged', 'Classic', coalesce(nullif(placement_group.name, ''), 'Unknown'), 'N/A']
        ELSE ['N/A', 'N/A', 'N/A', 'N/A'] END AS storage_class
    FROM tagged_unattached v
    LEFT JOIN catalog_targets t ON t.kind = 'volume_type' AND t.target = lower(v.type_link)
        AND t.account_id = v.account_id AND t.cloud_href = v.cloud_href
)
SELECT account_id, href, account_name, cloud_account_id, cloud, name, description, resource_uid,
    volume_type_href, iops, size, status,
    storage_class[1] AS disk_type, storage_class[2] AS storage_type,
    storage_class[3] AS storage_account, storage_class[4] AS resource_group,
    created_at, updated_at,
    coalesce(to_json(map_from_entries(list_sort(map_entries(cloud_specific_attributes))))::VARCHAR,
        '{}') AS attributes,
    concat('"', array_to_string(tag_names, '","'), '"') AS tags
FROM classified
