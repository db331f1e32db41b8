WITH RECURSIVE tenancies AS (
    SELECT DISTINCT account_id, provider, lower(tenant_uid) AS tenant
    FROM described_clouds JOIN accounts USING (account_id) WHERE tenant_uid <> ''
), reach AS (
    SELECT account_id, account_id AS member FROM accounts
    UNION
    SELECT reach.account_id, other.account_id
    FROM reach
    JOIN tenancies own ON own.account_id = reach.member
    JOIN tenancies other USING (provider, tenant)
)
SELECT reach.account_id, min(member) AS group_id, count(*) AS group_size,
    count(DISTINCT nullif(org_id, 0)) AS organizations
FROM reach JOIN accounts ON accounts.account_id = member
GROUP BY ALL
