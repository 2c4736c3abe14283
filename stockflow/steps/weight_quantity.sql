-- uses: finished_goods_catalog
SELECT l.store, l.line_id, l.qty, g.rate, (l.qty::DECIMAL(19, 4) * g.rate)::DECIMAL(31, 10) AS weighted_qty
FROM dispatch_lines l
JOIN plant_master o ON o.kind = 'orgs' AND o.owner_code = l.owner_code
JOIN finished_goods_catalog g ON g.site = l.site AND g.material_code = l.item_code AND g.org_id = o.org_id
