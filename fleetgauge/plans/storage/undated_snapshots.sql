SELECT account_id, href, cloud, resource_uid, size, created_at,
    if(created_at <> '', 'unreadable', 'missing') AS reason
FROM scoped_snapshots
WHERE created IS NULL
