SELECT account_id, href, recency, if(recency > 3 AND is_old, 'delete', 'keep') AS action, size
FROM (
    SELECT *, CASE WHEN created IS NOT NULL AND parent_link IS NOT NULL THEN row_number() OVER (
        PARTITION BY account_id, cloud_href, lower(parent_link)
        ORDER BY created DESC NULLS LAST, href)::INT END AS recency
    FROM scoped_snapshots
)
