WITH marked AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY region, resource_id ORDER BY ts) AS pause
    FROM desktop_use WHERE value > 0
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 20 MINUTE)
        OVER (PARTITION BY region, resource_id ORDER BY ts) AS session_number
    FROM marked
)
SELECT region, resource_id, min(ts) AS started, max(ts) AS ended, count(*) AS samples
FROM numbered
GROUP BY region, resource_id, session_number
