SELECT m.item_id AS material_id, m.site, m.org_id, m.item_code AS material_code, m.item_type AS material_type,
       cost.prop_value AS allow_val_range, process.prop_value AS allow_val_range1, r.rate
FROM item_master m
LEFT JOIN item_master cost ON cost.kind = 'item_props' AND cost.item_id = m.item_id AND cost.prop_name = '费用系数'
LEFT JOIN item_master process
       ON process.kind = 'item_props' AND process.item_id = m.item_id AND process.prop_name = '工艺分类'
LEFT JOIN plant_master r ON r.kind = 'rates' AND r.cost_class = cost.prop_value
WHERE m.kind = 'materials' AND m.item_type = 'FG'
