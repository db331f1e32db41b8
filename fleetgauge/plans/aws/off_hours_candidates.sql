SELECT region, resource_id AS instance_id,
    count(*) FILTER (office) AS office_samples, count(*) FILTER (NOT office) AS off_samples,
    avg(value) FILTER (office) AS office_avg, avg(value) FILTER (NOT office) AS off_avg
FROM (SELECT *, isodow(ts) <= 5 AND hour(ts) BETWEEN 8 AND 17 AS office FROM ec2_loads)
JOIN listed_ec2 USING (region, resource_id)
WHERE ts >= '2024-01-01' AND ts < '2024-01-31'
GROUP BY ALL
HAVING office_samples >= 24 AND off_samples >= 24
    AND round(off_avg, 6) < 5 AND round(office_avg, 6) >= 5
