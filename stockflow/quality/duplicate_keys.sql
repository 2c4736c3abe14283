WITH keyed AS (
    SELECT kind AS list_name, to_json(m)::VARCHAR AS content,
           CASE kind WHEN 'sites' THEN [site] WHEN 'orgs' THEN [owner_code] WHEN 'rates' THEN [cost_class]
                     WHEN 'shifts' THEN [shift_id] WHEN 'teams' THEN [team_id] WHEN 'prod_lines' THEN [prod_line_id]
                     WHEN 'zones' THEN [zone_org, site, zone_code, owner_code] END AS parts
    FROM plant_master m
    UNION ALL
    SELECT kind, to_json(m)::VARCHAR,
           CASE kind WHEN 'site_items' THEN [site, item_code, owner_code]
                     WHEN 'materials' THEN [site, org_id, item_code]
                     WHEN 'item_props' THEN [item_id, prop_name] END
    FROM item_master m
    UNION ALL SELECT 'batches', to_json(b)::VARCHAR, [batch] FROM batches b
    UNION ALL SELECT 'lots', to_json(l)::VARCHAR, [store, lot] FROM lots l
    UNION ALL SELECT 'work_orders', to_json(o)::VARCHAR, [work_order] FROM work_orders o WHERE valid_flag = '1'
)
SELECT list_name, parts[1] AS key_1, parts[2] AS key_2, parts[3] AS key_3, parts[4] AS key_4,
       count(*) AS row_count, count(DISTINCT content) AS distinct_rows
FROM keyed
WHERE list_count(parts) = len(parts)
GROUP BY ALL
HAVING count(*) > 1
