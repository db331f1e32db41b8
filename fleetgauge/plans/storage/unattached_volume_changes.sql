WITH earlier AS (
    SELECT * FROM volume_fetches WHERE fetched_at < '2024-01-15'
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY account_id, href)
), later AS (
    SELECT * FROM volume_fetches WHERE fetched_at < '2024-01-31'
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY account_id, href)
)
SELECT account_id, href,
    CASE WHEN earlier.is_unattached AND later.is_unattached THEN 'remaining'
        WHEN later.is_unattached THEN 'new' ELSE 'resolved' END AS change,
    earlier.size AS size_before, later.size AS size_after
FROM later LEFT JOIN earlier USING (account_id, href)
WHERE earlier.is_unattached OR later.is_unattached
