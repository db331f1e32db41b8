SELECT account_id, tag, count(*) AS volumes, sum(coalesce(size, 0))::BIGINT AS total_gb
FROM (
    SELECT DISTINCT account_id, href, size,
        unnest(if(len(tag_names) = 0, ['(untagged)'], [lower(t) FOR t IN tag_names])) AS tag
    FROM tagged_unattached
)
GROUP BY ALL
