WITH members AS (
    SELECT account_id, coalesce(org_id, 0) AS org_id,
        failed_stage IS NOT DISTINCT FROM 'session' AS locked_out,
        (SELECT count(*) FROM scoped_snapshots s WHERE s.account_id = a.account_id AND is_old)
            AS old
    FROM accounts a
), requests AS (
    SELECT org_id, sum(old)::BIGINT AS old,
        CASE WHEN org_id = 0 THEN bool_and(locked_out) ELSE arg_min(locked_out, account_id) END
            AS failed
    FROM members
    GROUP BY org_id
)
SELECT org_id::VARCHAR AS request_id,
    CASE WHEN failed THEN 'failed' WHEN old = 0 THEN 'empty' ELSE 'written' END AS status,
    CASE WHEN NOT failed THEN old END AS report_rows, 1::BIGINT AS attempts,
    TIMESTAMP '2024-01-31 12:00:00' AS run_time, CASE WHEN NOT failed THEN run_time END AS served_at
FROM requests
