SELECT account_id, href, fetch_id, cloud, name, size
FROM scoped_volumes
WHERE is_unattached
