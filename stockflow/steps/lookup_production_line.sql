SELECT b.*, o.prod_line_id, line.prod_line_name
FROM batches b
LEFT JOIN work_orders o ON o.work_order = b.work_order AND o.valid_flag = '1'
LEFT JOIN plant_master line ON line.kind = 'prod_lines' AND line.prod_line_id = o.prod_line_id
