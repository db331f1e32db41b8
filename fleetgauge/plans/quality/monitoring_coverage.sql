WITH known AS (
    SELECT 'agent' AS source, account_id::VARCHAR AS scope, EXISTS (
        FROM january_points p
        WHERE p.account_id = i.account_id AND p.instance_href = i.href AND ts >= '2024-01-17'
    ) AS delivered
    FROM current_instances i
    UNION ALL
    SELECT 'azure', subscription_id, EXISTS (
        FROM current_grains g
        WHERE g.resource_id = v.resource_id AND average IS NOT NULL
            AND ts >= '2024-01-17' AND ts < '2024-01-31')
    FROM azure_vms v
    UNION ALL
    SELECT service, region, EXISTS (
        FROM valued_samples s
        WHERE s.region = m.region AND s.resource_id = m.resource_id
            AND ts >= '2024-01-17' AND ts < '2024-01-31')
    FROM (SELECT DISTINCT service, region, resource_id FROM aws_mentions) m
)
SELECT source, scope, count(*) AS machines, count(*) FILTER (delivered) AS measured,
    avg(delivered::INT) AS share
FROM known
GROUP BY ALL
