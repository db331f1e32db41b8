SELECT account_id, cloud_href, kind, reason, count(*) AS resources
FROM (
    SELECT r.*, CASE
        WHEN a.account_id IS NULL THEN 'unknown_account'
        WHEN failed_stage IS NOT NULL THEN failed_stage
        WHEN c.cloud_href IS NULL THEN 'unknown_cloud'
        WHEN kind = 'instance' AND list_contains(failures, 'instances') THEN 'instances'
        WHEN kind = 'instance' AND list_contains(failures, 'instance_types') THEN 'instance_types'
        WHEN kind = 'volume' AND NOT has_volumes THEN 'no_volumes_link'
        WHEN kind = 'volume' AND list_contains(failures, 'volumes') THEN 'volumes'
        END AS reason
    FROM current_resources r
    LEFT JOIN accounts a ON a.account_id = r.account_id
    LEFT JOIN described_clouds c ON c.account_id = r.account_id AND c.cloud_href = r.cloud_href
)
WHERE kind <> 'snapshot' AND reason IS NOT NULL
GROUP BY ALL
