WITH marked AS (
    SELECT account_id, href, fetch_id, fetched_at,
        lower(state) AS folded_state, lower(type_link) AS instance_type_href,
        row_number() OVER w = 1
            OR lower(state) IS DISTINCT FROM lag(lower(state)) OVER w
            OR lower(type_link) IS DISTINCT FROM lag(lower(type_link)) OVER w AS changed
    FROM instance_fetches
    WINDOW w AS (PARTITION BY account_id, href ORDER BY fetch_id)
), numbered AS (
    SELECT *, count_if(changed) OVER (PARTITION BY account_id, href ORDER BY fetch_id) AS version
    FROM marked
), versions AS (
    SELECT account_id, href, version::INT AS version, folded_state, instance_type_href,
        arg_min(fetched_at, fetch_id) AS valid_from, count(*) AS fetches
    FROM numbered GROUP BY ALL
)
SELECT account_id, href, version, folded_state AS state, instance_type_href, valid_from,
    lead(valid_from) OVER (PARTITION BY account_id, href ORDER BY version) AS valid_to, fetches
FROM versions
