WITH attachments AS (
    SELECT DISTINCT account_id, cloud_href, href, name,
        unnest([lower(a.volume_href) FOR a IN volume_attachments]) AS target
    FROM scoped_instances WHERE lower(state) = 'stopped'
)
SELECT account_id, a.href, name, count(*) AS volumes, sum(coalesce(size, 0))::BIGINT AS total_gb
FROM attachments a JOIN volume_targets USING (account_id, cloud_href, target)
GROUP BY ALL
