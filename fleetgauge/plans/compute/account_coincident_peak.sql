WITH demands AS (
    SELECT account_id, instance_href, date_trunc('hour', ts) AS clock_hour, max(value) AS demand
    FROM january_points WHERE metric = 'memory:memory-used' GROUP BY ALL
), together AS (
    SELECT account_id, max(total) / 2 ** 30 AS coincident_gib,
        first(clock_hour ORDER BY total DESC, clock_hour) AS peak_hour
    FROM (SELECT account_id, clock_hour, sum(demand) AS total FROM demands GROUP BY ALL)
    GROUP BY ALL
), apart AS (
    SELECT account_id, count(*) AS instances, sum(peak) / 2 ** 30 AS separate_gib
    FROM (SELECT account_id, instance_href, max(demand) AS peak FROM demands GROUP BY ALL)
    GROUP BY ALL
)
SELECT account_id, instances, coincident_gib, peak_hour, separate_gib
FROM together JOIN apart USING (account_id)
