SELECT b.batch AS material_batch, b.work_order, b.order_type AS workorder_type,
       b.plan_start AS plan_begin_date, line.prod_line_name AS production_line
FROM batches b
LEFT JOIN work_orders o ON o.work_order = b.work_order AND o.valid_flag = '1'
LEFT JOIN plant_master line ON line.kind = 'prod_lines' AND line.prod_line_id = o.prod_line_id
WHERE b.order_type IN ('out_product', 'trial_product') AND b.plan_start >= TIMESTAMP '2026-01-01'
