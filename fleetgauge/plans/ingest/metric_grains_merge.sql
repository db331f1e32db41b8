SELECT resource_id, metric, ts, fetch_id, average, maximum, minimum, total, sample_count
FROM current_grains
