WITH members AS (
    SELECT account_id, coalesce(org_id, 0) AS org_id, failed_stage,
        failed_stage IS NOT DISTINCT FROM 'session' AS locked_out
    FROM accounts
), requests AS (
    SELECT org_id,
        CASE WHEN org_id = 0 THEN bool_and(locked_out) ELSE arg_min(locked_out, account_id) END
            AS failed
    FROM members
    GROUP BY org_id
)
SELECT r.org_id, failed,
    count(DISTINCT m.account_id) FILTER (failed_stage IS NULL) AS accounts,
    count(DISTINCT m.account_id) FILTER (failed_stage IS NOT NULL) AS skipped,
    count(href) AS found,
    count(href) FILTER (created IS NULL) AS undated,
    count(href) FILTER (is_old) AS old_count
FROM requests r
LEFT JOIN members m ON m.org_id = r.org_id AND NOT failed
LEFT JOIN scoped_snapshots s ON s.account_id = m.account_id
GROUP BY ALL
