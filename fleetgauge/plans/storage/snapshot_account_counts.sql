SELECT account_id, count(href) AS found,
    count(href) FILTER (created IS NULL) AS undated, count(href) FILTER (is_old) AS old_count
FROM accounts LEFT JOIN scoped_snapshots USING (account_id)
WHERE failed_stage IS NULL
GROUP BY ALL
