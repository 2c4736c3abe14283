-- uses: base_plan, stock_movements
SELECT batch, work_order, strftime(b.plan_start, '%Y-%m') AS old_month,
       if(e.op = 'delete', NULL, strftime(e.plan_start, '%Y-%m')) AS new_month,
       e.edit_id AS last_edit_id, e.side, e.edited_at, first_receipt_at, received
FROM base_plan b
JOIN (
    FROM batch_edits
    QUALIFY 1 = row_number() OVER (PARTITION BY batch, work_order ORDER BY edited_at DESC, edit_id DESC)
) e USING (batch, work_order)
JOIN (
    SELECT batch, min(moved_at) AS first_receipt_at, sum(quantity)::DECIMAL(28, 4) AS received
    FROM stock_movements
    WHERE movement = 'receipt'
    GROUP BY batch
) USING (batch)
WHERE b.order_type IN ('out_product', 'trial_product')
  AND old_month <> coalesce(new_month, '') AND e.edited_at > first_receipt_at
