WITH fetches AS (
    SELECT account_id, href, fetch_id, fetched_at, coalesce(lower(status), '') AS folded,
        bool_and(folded = 'available')
            OVER (PARTITION BY account_id, href ORDER BY fetch_id DESC) AS in_final_run
    FROM volume_fetches
)
SELECT account_id, href, size,
    arg_min(f.fetched_at, f.fetch_id) FILTER (in_final_run) AS idle_since,
    count(*) FILTER (in_final_run) AS idle_fetches,
    bool_or(folded = 'in-use') AS seen_in_use
FROM scoped_volumes JOIN fetches f USING (account_id, href)
WHERE is_unattached
GROUP BY ALL
