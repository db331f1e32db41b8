SELECT account_id, href, fetch_id, cloud_href, name, state, type_link AS instance_type_href,
    min(fetched_at) OVER machine AS first_seen, max(fetched_at) OVER machine AS last_seen
FROM instance_fetches
WINDOW machine AS (PARTITION BY account_id, href)
QUALIFY fetch_id = max(fetch_id) OVER machine
