WITH final_runs AS (
    SELECT account_id, href, fetch_id, fetched_at FROM volume_fetches
    QUALIFY bool_and(coalesce(lower(status), '') = 'available')
        OVER (PARTITION BY account_id, href ORDER BY fetch_id DESC)
), idle AS (
    SELECT account_id, href, size, arg_min(f.fetched_at, f.fetch_id) AS idle_since
    FROM scoped_volumes JOIN final_runs f USING (account_id, href)
    WHERE is_unattached
    GROUP BY ALL
), backups AS (
    SELECT account_id, v.href, s.href AS backup_href, created
    FROM current_snapshots s JOIN volume_targets v USING (account_id, cloud_href)
    WHERE target = lower(parent_link) AND lower(state) = 'available' AND created IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id, v.href ORDER BY created DESC, s.href) = 1
), claims AS (
    SELECT DISTINCT account_id, v.href, true AS claimed
    FROM current_instances JOIN volume_targets v USING (account_id, cloud_href)
    WHERE list_contains([lower(a.volume_href) FOR a IN volume_attachments], target)
)
SELECT account_id, href, size, idle_since, backup_href,
    CASE WHEN claimed THEN 'hold' WHEN created >= idle_since THEN 'delete'
        ELSE 'snapshot_first' END AS action
FROM idle LEFT JOIN backups USING (account_id, href) LEFT JOIN claims USING (account_id, href)
