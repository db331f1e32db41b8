WITH RECURSIVE descent AS (
    SELECT account_id, kind, href, kind AS root_kind, href AS root_href, 0 AS depth
    FROM storage_nodes WHERE parent_href IS NULL
    UNION ALL
    SELECT n.account_id, n.kind, n.href, root_kind, root_href, depth + 1
    FROM descent d
    JOIN storage_nodes n
        ON n.account_id = d.account_id AND n.parent_kind = d.kind AND n.parent_href = d.href
)
SELECT account_id, kind, href, root_kind, root_href, depth
FROM storage_nodes LEFT JOIN descent USING (account_id, kind, href)
