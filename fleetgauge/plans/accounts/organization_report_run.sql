WITH members AS (
    SELECT *, account_id = min(account_id) OVER organization AS is_parent,
        first(failed_stage) OVER (organization ORDER BY account_id) AS parent_failure
    FROM accounts WHERE org_id <> 0
    WINDOW organization AS (PARTITION BY org_id)
)
SELECT account_id, org_id, if(is_parent, 'parent', 'child') AS role,
    if(is_parent, NULL, string_split(replace(account_url, 'https://', ''), '/')[1]) AS endpoint,
    (SELECT count(*) FROM scoped_instances i WHERE i.account_id = m.account_id) AS instances
FROM members m
WHERE failed_stage IS DISTINCT FROM 'session' AND parent_failure IS DISTINCT FROM 'session'
