SELECT m.*, cost.prop_value AS cost_class, process.prop_value AS process_class
FROM (SELECT item_id, site, org_id, item_code, item_type FROM item_master WHERE kind = 'materials') m
LEFT JOIN (FROM item_master WHERE kind = 'item_props' AND prop_name = '费用系数') cost USING (item_id)
LEFT JOIN (FROM item_master WHERE kind = 'item_props' AND prop_name = '工艺分类') process USING (item_id)
