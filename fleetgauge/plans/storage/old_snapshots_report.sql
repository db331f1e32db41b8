SELECT s.account_id, s.href, account_name, cloud_account_id, cloud, name, description,
    resource_uid, s.size, created_at AS started_at, updated_at,
    coalesce(to_json(map_from_entries(list_sort(map_entries(cloud_specific_attributes))))::VARCHAR,
        '{}') AS attributes,
    state,
    if(v.href IS NULL, 'Not Available', parent_link) AS parent_volume,
    concat('"', array_to_string(tag_names, '","'), '"') AS tags
FROM scoped_snapshots s
LEFT JOIN tag_lists USING (account_id, href)
LEFT JOIN volume_targets v ON v.target = lower(s.parent_link)
    AND v.account_id = s.account_id AND v.cloud_href = s.cloud_href
WHERE is_old
