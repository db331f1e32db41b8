SELECT 'unattached_volume' AS kind, account_id, href, account_name, cloud, size, created
FROM scoped_volumes WHERE is_unattached
UNION ALL
SELECT 'old_snapshot', account_id, href, account_name, cloud, size, created
FROM scoped_snapshots WHERE is_old
