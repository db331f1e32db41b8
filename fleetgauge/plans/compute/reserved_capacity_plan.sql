WITH spans AS (
    SELECT *, greatest(fetched_at, TIMESTAMP '2024-01-01') AS started,
        least(TIMESTAMP '2024-01-31', lead(fetched_at) OVER (
            PARTITION BY account_id, href ORDER BY fetched_at, fetch_id)) AS ended
    FROM instance_fetches LEFT JOIN fetched_types USING (fetch_id)
), running AS (
    SELECT cloud_href, type_name AS instance_type, started, ended,
        coalesce((SELECT min(a.account_id) FROM accounts a WHERE a.org_id = nullif(c.org_id, 0)),
            c.account_id) AS parent_id,
        coalesce('uid ' || lower(nullif(resource_uid, '')), account_id || ' ' || href) AS machine
    FROM spans JOIN reachable_clouds c USING (account_id, cloud_href)
    WHERE lower(state) = 'operational' AND type_name <> '' AND started < ended
), stretches AS (
    SELECT *, epoch_us(lead(since) OVER (
        PARTITION BY parent_id, cloud_href, instance_type ORDER BY since)) - epoch_us(since) AS span
    FROM (
        SELECT DISTINCT parent_id, cloud_href, instance_type, unnest([started, ended]) AS since
        FROM running)
), levels AS (
    SELECT parent_id, cloud_href, instance_type, span, count(DISTINCT machine) AS machines
    FROM stretches JOIN running USING (parent_id, cloud_href, instance_type)
    WHERE started <= since AND since < ended
    GROUP BY parent_id, cloud_href, instance_type, since, span
), reached AS (
    SELECT *, sum(span) OVER (
        PARTITION BY parent_id, cloud_href, instance_type ORDER BY machines DESC) AS at_least
    FROM levels
), planned AS (
    SELECT *, max(CASE WHEN at_least >= 21 * 86400000000 THEN machines ELSE 0 END) OVER (
        PARTITION BY parent_id, cloud_href, instance_type) AS reserve
    FROM reached
)
SELECT parent_id, cloud_href, instance_type, max(machines) AS peak, reserve,
    sum(span / 3600e6 * machines) AS hours,
    sum(span / 3600e6 * least(machines, reserve)) AS covered_hours
FROM planned
GROUP BY ALL
