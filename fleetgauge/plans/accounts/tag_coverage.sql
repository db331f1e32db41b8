SELECT account_id, kind, count(*) AS resources, count(*) FILTER (len(tag_names) > 0) AS tagged,
    count(*) FILTER (len(owner_tags) > 0) AS owned,
    len(list_distinct(flatten(list(coalesce(owner_tags, []))))) AS owners
FROM (
    SELECT *, [lower(t) FOR t IN tag_names IF lower(t) LIKE 'meta:owner=_%'] AS owner_tags
    FROM current_resources LEFT JOIN tag_lists USING (account_id, href)
)
GROUP BY ALL
