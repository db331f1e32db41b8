SELECT service, region, resource_id, count(*) AS mentions, min(page_id) AS first_page
FROM aws_mentions
GROUP BY ALL
