WITH busy AS (
    SELECT account_id, instance_href, ts, min(value) AS idle
    FROM agent_points WHERE metric = 'cpu-0:cpu-idle' AND value <= 20 GROUP BY ALL
), marked AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY account_id, instance_href ORDER BY ts) AS pause
    FROM busy
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 20 SECOND)
        OVER (PARTITION BY account_id, instance_href ORDER BY ts) AS episode
    FROM marked
)
SELECT account_id, instance_href, min(ts) AS started, max(ts) AS ended,
    count(*) AS readings, 100 - min(idle) AS cpu_max
FROM numbered
GROUP BY account_id, instance_href, episode
HAVING count(*) >= 15
