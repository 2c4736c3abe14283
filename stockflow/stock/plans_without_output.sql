-- uses: stock_movements
SELECT batch, first_plan_start, work_order_count,
       count(*) FILTER (movement = 'receipt') AS receipt_count, count(*) FILTER (movement = 'return') AS return_count,
       coalesce(sum(quantity), 0)::DECIMAL(28, 4) AS net_quantity,
       if(receipt_count = 0, 'not_received', 'cancelled_out') AS status
FROM (
    SELECT batch, min(plan_start) AS first_plan_start, count(DISTINCT work_order) AS work_order_count
    FROM batches
    WHERE batch IS NOT NULL AND order_type IN ('out_product', 'trial_product') AND plan_start >= TIMESTAMP '2026-01-01'
    GROUP BY batch
)
LEFT JOIN stock_movements USING (batch)
GROUP BY batch, first_plan_start, work_order_count
HAVING receipt_count = 0 OR net_quantity <= 0
