SELECT account_id, href, coalesce(name, '') AS name, coalesce(description, '') AS description,
    size, coalesce(status, '') AS status,
    concat('"', array_to_string(tag_names, '","'), '"') AS tags
FROM current_volumes LEFT JOIN tag_lists USING (account_id, href)
