WITH tallies AS (
    SELECT kind, provider, entry.key AS attribute, entry.value AS value, count(*) AS n
    FROM (
        SELECT kind, coalesce(provider, 'other') AS provider,
            unnest(map_entries(cloud_specific_attributes)) AS entry
        FROM current_resources LEFT JOIN described_clouds USING (account_id, cloud_href)
    )
    GROUP BY ALL
)
SELECT kind, provider, attribute, sum(n)::BIGINT AS resources,
    sum(if(value IS NULL, n, 0))::BIGINT AS null_values, count(value) AS distinct_values,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value
FROM tallies
GROUP BY ALL
