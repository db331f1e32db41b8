SELECT kind, cloud_href, lower(c.tenant_uid) AS tenant_uid, lower(r.resource_uid) AS resource_uid,
    count(DISTINCT account_id) AS accounts, min(account_id) AS first_account
FROM current_resources r JOIN clouds c USING (account_id, cloud_href)
WHERE kind <> 'snapshot' AND c.tenant_uid <> '' AND r.resource_uid <> ''
GROUP BY ALL
HAVING count(DISTINCT account_id) >= 2
