-- uses: product_inbound
SELECT CASE grouping(month, company_id, production_line)
           WHEN 0 THEN 'line' WHEN 1 THEN 'site' WHEN 3 THEN 'month' ELSE 'total' END AS level,
       month, company_id, production_line,
       sum(quantity)::DECIMAL(28, 4) AS quantity, sum(hourly_output) AS hourly_output,
       sum(c_lot_quantity)::DECIMAL(28, 4) AS c_lot_quantity,
       coalesce(sum(quantity) FILTER (workorder_type = 'trial_product'), 0)::DECIMAL(28, 4) AS trial_quantity,
       count(DISTINCT material_batch) AS batch_count,
       CASE WHEN sum(quantity) > 0 THEN sum(c_lot_quantity)::DOUBLE / sum(quantity)::DOUBLE END AS good_share
FROM (SELECT *, left(date, 7) AS month FROM product_inbound)
GROUP BY ROLLUP (month, company_id, production_line)
