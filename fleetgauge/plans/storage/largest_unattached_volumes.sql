SELECT org_id,
    row_number() OVER (PARTITION BY org_id ORDER BY size DESC, account_id, href)::INT AS rank,
    account_id, href, name, size, size / sum(size) OVER (PARTITION BY org_id) AS share
FROM (SELECT * REPLACE (coalesce(org_id, 0) AS org_id) FROM scoped_volumes)
WHERE is_unattached AND size > 0
QUALIFY rank <= 10
