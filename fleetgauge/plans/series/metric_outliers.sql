WITH centred AS (
    SELECT *, count(*) OVER peers AS n, quantile_disc(value, 0.5) OVER peers AS typical
    FROM valued_samples
    WINDOW peers AS (PARTITION BY resource_id, metric, hour(ts))
), scaled AS (
    SELECT *, quantile_disc(abs(value - typical), 0.5) OVER peers AS spread
    FROM centred
    WINDOW peers AS (PARTITION BY resource_id, metric, hour(ts))
)
SELECT sample_id, resource_id, metric, ts, value, typical,
    0.6745 * (value - typical) / spread AS score
FROM scaled
WHERE n >= 10 AND spread > 0 AND abs(score) > 3.5
