-- Relatives share their last ancestors: one root, or one cycle. The least of those names a family.
WITH RECURSIVE ancestry AS (
    SELECT account_id, kind, href, parent_kind AS above_kind, parent_href AS above_href
    FROM storage_nodes WHERE parent_href IS NOT NULL
    UNION
    SELECT a.account_id, a.kind, a.href, n.parent_kind, n.parent_href
    FROM ancestry a
    JOIN storage_nodes n
        ON n.account_id = a.account_id AND n.kind = a.above_kind AND n.href = a.above_href
    WHERE n.parent_href IS NOT NULL
), last_ancestors AS (
    SELECT account_id, kind AS above_kind, href AS above_href
    FROM storage_nodes WHERE parent_href IS NULL
    UNION
    SELECT account_id, kind, href FROM ancestry WHERE kind = above_kind AND href = above_href
), families AS (
    SELECT account_id, kind, href, min(above_kind || ' ' || above_href) AS founder
    FROM (FROM ancestry UNION SELECT account_id, kind, href, kind, href FROM storage_nodes)
    JOIN last_ancestors USING (account_id, above_kind, above_href)
    GROUP BY ALL
)
SELECT account_id, min(href) FILTER (kind = 'volume') AS family_href,
    count(*) FILTER (kind = 'volume') AS volumes, count(*) FILTER (kind = 'snapshot') AS snapshots,
    sum(coalesce(size, 0))::BIGINT AS total_gb
FROM storage_nodes JOIN families USING (account_id, kind, href)
GROUP BY account_id, founder
HAVING count(*) >= 2 AND NOT bool_or(in_use)
