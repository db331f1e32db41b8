WITH banded AS (
    SELECT provider AS vendor, is_unattached, coalesce(size, 0) AS gb, CASE
        WHEN created IS NULL THEN 'undated'
        WHEN created + INTERVAL 90 DAY > '2024-01-31' THEN 'under_90d'
        WHEN created + INTERVAL 365 DAY > '2024-01-31' THEN 'under_365d'
        ELSE 'older' END AS band
    FROM scoped_volumes
)
SELECT coalesce(vendor, 'all') AS provider, coalesce(band, 'all') AS age_band,
    count(*) AS volumes, sum(gb)::BIGINT AS total_gb,
    count(*) FILTER (is_unattached) AS unattached,
    sum(if(is_unattached, gb, 0))::BIGINT AS unattached_gb
FROM banded
GROUP BY CUBE (vendor, band)
HAVING count(*) > 0
