SELECT s.account_id, s.cloud_href, lower(parent_link) AS parent_href, count(*) AS snapshots,
    sum(coalesce(s.size, 0))::BIGINT AS total_gb, min(created) AS oldest, max(created) AS newest
FROM scoped_snapshots s
ANTI JOIN volume_targets v ON v.target = lower(s.parent_link)
    AND v.account_id = s.account_id AND v.cloud_href = s.cloud_href
WHERE parent_link IS NOT NULL
GROUP BY ALL
