SELECT resource_id, metric,
    max(value) AS maximum, first(ts ORDER BY value DESC, ts) FILTER (value IS NOT NULL) AS max_at,
    min(value) AS minimum, first(ts ORDER BY value, ts) FILTER (value IS NOT NULL) AS min_at,
    first(value ORDER BY ts, sample_id) AS earliest_value,
    last(value ORDER BY ts, sample_id) AS latest_value
FROM distinct_samples
GROUP BY ALL
