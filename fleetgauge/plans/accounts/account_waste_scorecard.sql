WITH machines AS (
    SELECT account_id, count(*) AS n, count(*) FILTER (lowest > 80 AND round(mean, 6) > 95) AS idle
    FROM scoped_instances
    LEFT JOIN (FROM reported_figures WHERE metric = 'cpu-0:cpu-idle') USING (account_id, href)
    GROUP BY ALL
), disks AS (
    SELECT account_id, count(*) AS n, sum(size)::BIGINT AS gb
    FROM scoped_volumes WHERE is_unattached GROUP BY ALL
), backups AS (
    SELECT account_id, count(*) AS n, sum(size)::BIGINT AS gb
    FROM scoped_snapshots WHERE is_old GROUP BY ALL
)
SELECT account_id, coalesce(machines.n, 0) AS instances, coalesce(idle, 0) AS idle_instances,
    coalesce(disks.n, 0) AS unattached_volumes, coalesce(disks.gb, 0) AS unattached_gb,
    coalesce(backups.n, 0) AS old_snapshots, coalesce(backups.gb, 0) AS old_snapshot_gb
FROM accounts
LEFT JOIN machines USING (account_id)
LEFT JOIN disks USING (account_id)
LEFT JOIN backups USING (account_id)
WHERE failed_stage IS NULL
