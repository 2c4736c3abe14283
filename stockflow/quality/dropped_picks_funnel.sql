SELECT store, site, reason, count(*) AS row_count, sum(qty)::DECIMAL(28, 4) AS qty
FROM (
    SELECT p.store, p.site, p.qty, CASE
        WHEN (p.store = 'live' OR (p.store = 'archive' AND p.shard_site = p.site)) IS NOT TRUE THEN 'wrong_shard'
        WHEN NOT EXISTS (FROM plant_master s WHERE s.kind = 'sites' AND s.site = p.site) THEN 'offline_site'
        WHEN l.line_id IS NULL THEN 'no_line'
        WHEN h.header_id IS NULL THEN 'no_header'
        WHEN h.doc_type IS DISTINCT FROM 'WGTH' THEN 'other_doc_type'
        WHEN NOT EXISTS (
            FROM lots t
            WHERE t.store = p.store AND t.site = p.site AND t.lot = p.lot
              AND (t.store = 'live' OR t.shard_site = t.site)
        ) THEN 'no_lot'
        WHEN NOT EXISTS (
            FROM batches b
            WHERE b.batch = l.batch AND b.order_type IN ('out_product', 'trial_product')
              AND b.plan_start >= TIMESTAMP '2026-01-01'
        ) THEN 'no_plan'
        WHEN NOT EXISTS (FROM plant_master o WHERE o.kind = 'orgs' AND o.owner_code = l.owner_code) THEN 'no_org'
        WHEN NOT EXISTS (
            FROM item_master i
            WHERE i.kind = 'site_items' AND i.site = p.site AND i.item_code = l.item_code
              AND i.owner_code = l.owner_code
        ) THEN 'no_site_item'
        WHEN NOT EXISTS (
            FROM item_master m JOIN plant_master o ON o.kind = 'orgs' AND o.org_id = m.org_id
            WHERE m.kind = 'materials' AND m.item_type = 'FG' AND m.site = p.site AND m.item_code = l.item_code
              AND o.owner_code = l.owner_code
        ) THEN 'not_finished_good'
        ELSE 'counted' END AS reason
    FROM picks p
    LEFT JOIN (FROM dispatch_lines WHERE store = 'live' OR shard_site = site) l
           ON l.store = p.store AND l.site = p.site AND l.line_id = p.line_id
    LEFT JOIN (FROM dispatch_headers WHERE store = 'live' OR shard_site = site) h
           ON h.store = l.store AND h.site = l.site AND h.header_id = l.header_id
)
GROUP BY ALL
