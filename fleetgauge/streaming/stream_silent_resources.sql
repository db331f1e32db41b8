SELECT *, (epoch_us(max(last_ts) OVER ()) - epoch_us(last_ts)) / 3600e6 AS silent_hours
FROM (SELECT namespace, resource_id, max(ts) AS last_ts FROM valued_samples GROUP BY ALL)
QUALIFY silent_hours > 48
