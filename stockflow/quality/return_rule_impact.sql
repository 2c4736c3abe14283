-- uses: enriched_movements
SELECT company_id, material_code, strftime(plan_begin_date, '%Y-%m') AS month,
       coalesce(sum(quantity) FILTER (movement = 'requested_return'), 0)::DECIMAL(28, 4) AS old_quantity,
       coalesce(sum(quantity) FILTER (movement = 'return'), 0)::DECIMAL(28, 4) AS new_quantity,
       coalesce(sum(c_lot_quantity) FILTER (movement = 'requested_return'), 0)::DECIMAL(28, 4) AS old_good_quantity,
       coalesce(sum(c_lot_quantity) FILTER (movement = 'return'), 0)::DECIMAL(28, 4) AS new_good_quantity
FROM enriched_movements
WHERE store = 'live'
GROUP BY ALL
HAVING old_quantity <> new_quantity OR old_good_quantity <> new_good_quantity
