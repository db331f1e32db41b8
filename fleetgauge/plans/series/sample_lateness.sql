SELECT namespace, ts::DATE AS day, count(*) AS samples, sum(deliveries - 1)::BIGINT AS copies,
    count(*) FILTER (received_at < ts) AS early,
    count(*) FILTER (received_at > ts + INTERVAL 1 HOUR) AS over_hour,
    count(*) FILTER (received_at::DATE > ts::DATE) AS next_day,
    max(epoch_us(received_at) - epoch_us(ts)) / 1e6 AS max_delay_seconds
FROM distinct_samples
JOIN (SELECT sample_id, count(*) AS deliveries FROM cloud_samples GROUP BY ALL) USING (sample_id)
GROUP BY ALL
