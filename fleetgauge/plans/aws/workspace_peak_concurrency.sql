-- The number connected can only rise where a mark starts, so only those instants are counted.
WITH marks AS (
    SELECT region, resource_id, day, greatest(ts, day::TIMESTAMP) AS started,
        ts + INTERVAL 15 MINUTE AS ended
    FROM (SELECT *, unnest([ts::DATE, ts::DATE + 1]) AS day FROM desktop_use WHERE value > 0)
    WHERE started < ended
), levels AS (
    SELECT region, day, instant, count(DISTINCT resource_id) AS connected
    FROM (SELECT DISTINCT region, day, started AS instant FROM marks) JOIN marks USING (region, day)
    WHERE started <= instant AND instant < ended
    GROUP BY ALL
)
SELECT region, day, workspaces, max(connected) AS peak,
    first(instant ORDER BY connected DESC, instant) AS peak_at
FROM levels
JOIN (SELECT region, day, count(DISTINCT resource_id) AS workspaces FROM marks GROUP BY ALL)
    USING (region, day)
GROUP BY ALL
