-- Terms that several statements build on, one per paragraph, each after the terms that it uses.
-- All times are turned into plain UTC timestamps here.
instance_fetches AS (
    SELECT * REPLACE (fetched_at AT TIME ZONE 'UTC' AS fetched_at),
        nullif([l.href FOR l IN links IF lower(l.rel) = 'instance_type'][1], '') AS type_link,
        coalesce([lower(m.plugin || ':' || m.view) FOR m IN monitoring_metrics], []) AS advertised
    FROM instances
    QUALIFY row_number() OVER (PARTITION BY fetch_id) = 1
),

current_instances AS (
    SELECT * FROM instance_fetches
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY account_id, href)
),

creation_dates AS (
    SELECT created_at, CASE
        WHEN regexp_full_match(created_at, '\d{4}/\d\d/\d\d')
            THEN try_strptime(created_at, '%Y/%m/%d')
        WHEN regexp_full_match(created_at, '\d{4}/\d\d/\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(created_at, '%Y/%m/%d %H:%M:%S')
        WHEN regexp_full_match(created_at, '\d{4}/\d\d/\d\d \d\d:\d\d:\d\d [+-]\d{4}')
            THEN try_strptime(created_at, '%Y/%m/%d %H:%M:%S %z') AT TIME ZONE 'UTC'
        WHEN regexp_full_match(created_at, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
            THEN try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ')
        END AS created
    FROM (SELECT created_at FROM disk_volumes UNION SELECT created_at FROM volume_snapshots)
),

volume_fetches AS (
    SELECT * REPLACE (fetched_at AT TIME ZONE 'UTC' AS fetched_at),
        nullif([l.href FOR l IN links IF lower(l.rel) = 'volume_type'][1], '') AS type_link,
        nullif([l.href FOR l IN links IF lower(l.rel) = 'placement_group'][1], '') AS group_link,
        nullif([l.href FOR l IN links IF lower(l.rel) = 'parent_volume_snapshot'][1], '')
            AS parent_link,
        coalesce(lower(status), '') = 'available'
            AND coalesce(resource_uid, '') NOT ILIKE '%system@Microsoft.Compute/Images/%'
            AND coalesce(resource_uid, '') NOT ILIKE '%@images%' AS is_unattached
    FROM disk_volumes LEFT JOIN creation_dates USING (created_at)
    QUALIFY row_number() OVER (PARTITION BY fetch_id) = 1
),

current_volumes AS (
    SELECT * FROM volume_fetches
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY account_id, href)
),

current_snapshots AS (
    SELECT *,
        nullif([l.href FOR l IN links IF lower(l.rel) = 'parent_volume'][1], '') AS parent_link
    FROM volume_snapshots LEFT JOIN creation_dates USING (created_at)
    QUALIFY row_number() OVER (PARTITION BY account_id, href) = 1
),

current_resources AS (
    SELECT 'instance' AS kind, account_id, cloud_href, href, resource_uid, cloud_specific_attributes
    FROM current_instances
    UNION ALL
    SELECT 'volume', account_id, cloud_href, href, resource_uid, cloud_specific_attributes
    FROM current_volumes
    UNION ALL
    SELECT 'snapshot', account_id, cloud_href, href, resource_uid, cloud_specific_attributes
    FROM current_snapshots
),

catalog_entries AS (
    SELECT *, nullif(CASE
        WHEN regexp_full_match(memory, '\d+') THEN memory::DOUBLE * 1024 * 1024
        WHEN regexp_full_match(memory, '\d+(\.\d+)? [KMGTPkmgtp][Bb]')
            THEN split_part(memory, ' ', 1)::DOUBLE * pow(1024, instr('KMGTP', upper(memory[-2])))
        END, 0) AS memory_bytes
    FROM cloud_catalog
    QUALIFY row_number() OVER (PARTITION BY account_id, href) = 1
),

-- What a link can point to: of hrefs that differ only in case, the least.
catalog_targets AS (
    SELECT *, lower(href) AS target FROM catalog_entries
    QUALIFY href = min(href) OVER (PARTITION BY kind, account_id, cloud_href, lower(href))
),

volume_targets AS (
    SELECT account_id, cloud_href, href, size, lower(href) AS target FROM current_volumes
    QUALIFY href = min(href) OVER (PARTITION BY account_id, cloud_href, lower(href))
),

snapshot_targets AS (
    SELECT account_id, cloud_href, href, lower(href) AS target FROM current_snapshots
    QUALIFY href = min(href) OVER (PARTITION BY account_id, cloud_href, lower(href))
),

fetched_types AS (
    SELECT i.fetch_id, t.href AS type_href, t.name AS type_name, t.cpu_count, t.memory_bytes
    FROM instance_fetches i
    JOIN catalog_targets t ON t.kind = 'instance_type' AND t.target = lower(i.type_link)
        AND t.account_id = i.account_id AND t.cloud_href = i.cloud_href
),

described_clouds AS (
    SELECT *,
        coalesce(nullif(regexp_extract(lower(display_name), '^(azurerm|azure|aws|ec2|google)'), ''),
            'other') AS provider,
        coalesce(failed_stages, []) AS failures,
        coalesce([l.href FOR l IN links IF lower(l.rel) = 'volumes'][1], '') <> '' AS has_volumes,
        coalesce([l.href FOR l IN links IF lower(l.rel) = 'volume_snapshots'][1], '') <> ''
            AS has_snapshots
    FROM clouds
),

reachable_clouds AS (
    SELECT account_id, cloud_href, org_id, coalesce(account_name, 'Unknown') AS account_name,
        tenant_uid AS cloud_account_id, display_name AS cloud, provider, has_snapshots,
        NOT list_has_any(failures, ['instances', 'instance_types']) AS instances_listed,
        has_volumes AND NOT list_contains(failures, 'volumes') AS volumes_listed
    FROM described_clouds JOIN accounts USING (account_id)
    WHERE failed_stage IS NULL
),

scoped_instances AS (
    SELECT * FROM current_instances JOIN reachable_clouds USING (account_id, cloud_href)
    WHERE instances_listed
),

scoped_volumes AS (
    SELECT * FROM current_volumes JOIN reachable_clouds USING (account_id, cloud_href)
    WHERE volumes_listed
),

scoped_snapshots AS (
    SELECT *, coalesce(created < TIMESTAMP '2023-11-01', false) AS is_old
    FROM current_snapshots JOIN reachable_clouds USING (account_id, cloud_href)
    WHERE volumes_listed AND has_snapshots AND (
        provider <> 'aws' OR cloud_account_id IS NULL
        OR lower(aws_owner_id) = lower(cloud_account_id))
),

tag_lists AS (
    SELECT DISTINCT account_id, resource_href AS href,
        [t.name FOR t IN tags IF t.name IS NOT NULL] AS tag_names
    FROM resource_tags
),

tagged_unattached AS (
    SELECT v.*, g.href AS group_href, g.cloud_specific_attributes AS group_attributes,
        coalesce(own.tag_names, []) || coalesce(inherited.tag_names, []) AS tag_names
    FROM scoped_volumes v
    LEFT JOIN catalog_targets g ON v.provider = 'azurerm' AND g.kind = 'placement_group'
        AND g.target = lower(v.group_link)
        AND g.account_id = v.account_id AND g.cloud_href = v.cloud_href
    LEFT JOIN tag_lists own ON own.account_id = v.account_id AND own.href = v.href
    LEFT JOIN tag_lists inherited ON inherited.account_id = v.account_id AND inherited.href = g.href
    WHERE is_unattached
),

storage_nodes AS (
    SELECT v.account_id, 'volume' AS kind, v.href, 'snapshot' AS parent_kind, p.href AS parent_href,
        v.size, coalesce(lower(v.status) = 'in-use', false) AS in_use
    FROM current_volumes v
    LEFT JOIN snapshot_targets p ON p.target = lower(v.parent_link)
        AND p.account_id = v.account_id AND p.cloud_href = v.cloud_href
    UNION ALL
    SELECT s.account_id, 'snapshot', s.href, 'volume', p.href, s.size, false
    FROM current_snapshots s
    LEFT JOIN volume_targets p ON p.target = lower(s.parent_link)
        AND p.account_id = s.account_id AND p.cloud_href = s.cloud_href
),

agent_points AS (
    SELECT account_id, instance_href, metric, value,
        (window_start AT TIME ZONE 'UTC') + (place - 1) * INTERVAL 20 SECOND AS ts
    FROM (
        SELECT account_id, instance_href, metric, window_start,
            unnest(series.points) AS value, generate_subscripts(series.points, 1) AS place
        FROM (
            SELECT * EXCLUDE (variables_data), unnest(variables_data) AS series
            FROM (
                SELECT * FROM monitoring_data
                QUALIFY row_number() OVER (
                    PARTITION BY account_id, instance_href, metric, window_start
                    ORDER BY fetch_id DESC) = 1)))
    WHERE value IS NOT NULL
),

january_points AS (
    SELECT * FROM agent_points WHERE ts >= '2024-01-01' AND ts < '2024-01-31'
),

-- The figures of the utilization report: no zeros, and only metrics that the instance lists.
reported_figures AS (
    SELECT i.account_id, i.href, metric,
        count(*) AS readings, avg(value) AS mean, min(value) AS lowest, max(value) AS highest
    FROM january_points p
    JOIN current_instances i ON i.account_id = p.account_id AND i.href = p.instance_href
    WHERE value <> 0 AND list_contains(advertised, metric)
    GROUP BY ALL
),

vm_states AS (
    SELECT *,
        CASE WHEN os_profile.windows_configuration IS NOT NULL THEN 'IaaSDiagnostics'
            WHEN os_profile.linux_configuration IS NOT NULL THEN 'LinuxDiagnostic' END AS expected,
        coalesce(list_contains(
            [lower(e.name) FOR e IN extensions
                IF lower(e.provisioning_state) = 'succeeded' AND length(e.public_settings) > 300],
            lower(expected)), false) AS extension_installed,
        coalesce(lower(statuses[2].display_status) = 'vm running', false) AS running
    FROM azure_vms
),

current_grains AS (
    SELECT * REPLACE (ts AT TIME ZONE 'UTC' AS ts) FROM metric_grains
    QUALIFY row_number() OVER (PARTITION BY resource_id, metric, ts ORDER BY fetch_id DESC) = 1
),

vm_counters AS (
    SELECT resource_id, metric, avg(coalesce(average, 0)) AS mean, max(maximum) AS peak,
        first(maximum ORDER BY ts) AS earliest
    FROM current_grains JOIN vm_states USING (resource_id)
    WHERE extension_installed AND ts >= '2024-01-17 12:00:00' AND ts < '2024-01-31 12:00:00'
    GROUP BY ALL
),

aws_mentions AS (
    SELECT * FROM (
        SELECT 'ec2' AS service, page_id, region,
            unnest([i.instance_id FOR i IN reservation.instances]) AS resource_id
        FROM (SELECT page_id, region, unnest(reservations) AS reservation FROM aws_listings)
        UNION ALL
        SELECT 'workspaces', page_id, region, unnest([w.workspace_id FOR w IN workspaces])
        FROM aws_listings)
    WHERE resource_id IS NOT NULL
),

listed_ec2 AS (
    SELECT DISTINCT region, resource_id FROM aws_mentions WHERE service = 'ec2'
),

listed_desktops AS (
    SELECT DISTINCT region, resource_id FROM aws_mentions WHERE service = 'workspaces'
),

distinct_samples AS (
    SELECT DISTINCT * REPLACE (
        ts AT TIME ZONE 'UTC' AS ts, received_at AT TIME ZONE 'UTC' AS received_at)
    FROM cloud_samples
),

valued_samples AS (
    SELECT * FROM distinct_samples WHERE value IS NOT NULL
),

ec2_loads AS (
    SELECT * FROM valued_samples WHERE namespace = 'AWS/EC2' AND metric = 'CPUUtilization'
),

desktop_use AS (
    SELECT * FROM valued_samples WHERE namespace = 'AWS/WorkSpaces' AND metric = 'UserConnected'
),

desktop_periods AS (
    SELECT region, resource_id,
        time_bucket(INTERVAL 14 DAY, ts, TIMESTAMP '2024-01-01') AS period_start,
        avg(value) AS average, sum(value) AS total, max(value) AS maximum, min(value) AS minimum
    FROM desktop_use
    WHERE ts >= '2024-01-01' AND ts < '2024-01-31'
    GROUP BY ALL
)
