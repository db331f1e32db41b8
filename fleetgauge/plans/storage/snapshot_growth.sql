SELECT *, sum(added_gb) OVER (PARTITION BY account_id ORDER BY month)::BIGINT AS cumulative_gb
FROM (
    SELECT account_id, date_trunc('month', created)::DATE AS month,
        count(*) AS snapshots, sum(coalesce(size, 0))::BIGINT AS added_gb
    FROM scoped_snapshots WHERE created IS NOT NULL GROUP BY ALL
)
