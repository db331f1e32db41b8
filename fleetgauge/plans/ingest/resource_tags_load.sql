SELECT *, lower(string_split(name, '=')[1]) AS tag_key,
    if(contains(name, '='), substr(name, instr(name, '=') + 1), NULL) AS tag_value
FROM (
    SELECT DISTINCT account_id, resource_href, (generate_subscripts(tags, 1) - 1)::INT AS position,
        unnest([t.name FOR t IN tags]) AS name
    FROM resource_tags
)
WHERE name IS NOT NULL
