WITH pointers AS (
    SELECT account_id, cloud_href, href, 'instance_type' AS rel, type_link AS target
    FROM current_instances
    UNION ALL SELECT account_id, cloud_href, href, 'volume_type', type_link FROM current_volumes
    UNION ALL
    SELECT account_id, cloud_href, href, 'placement_group', group_link FROM current_volumes
    UNION ALL
    SELECT account_id, cloud_href, href, 'parent_volume_snapshot', parent_link FROM current_volumes
    UNION ALL
    SELECT account_id, cloud_href, href, 'parent_volume', parent_link FROM current_snapshots
), ends AS (
    SELECT kind AS rel, account_id, cloud_href, href FROM cloud_catalog
    UNION ALL SELECT 'parent_volume_snapshot', account_id, cloud_href, href FROM current_snapshots
    UNION ALL SELECT 'parent_volume', account_id, cloud_href, href FROM current_volumes
)
SELECT account_id, href, rel, target,
    EXISTS (
        FROM ends e
        WHERE e.rel = p.rel AND lower(e.href) = lower(target) AND e.account_id <> p.account_id
    ) AS in_other_account
FROM pointers p
WHERE target IS NOT NULL AND NOT EXISTS (
    FROM ends e
    WHERE e.rel = p.rel AND lower(e.href) = lower(target)
        AND e.account_id = p.account_id AND e.cloud_href = p.cloud_href
)
