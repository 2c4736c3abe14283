-- uses: base_plan, upsert_batch_edits
SELECT batch, work_order,
       CASE WHEN o.batch IS NULL THEN 'added' WHEN n.batch IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.order_type AS old_order_type, n.order_type AS new_order_type,
       o.plan_start AS old_plan_start, n.plan_start AS new_plan_start
FROM base_plan o FULL JOIN upsert_batch_edits n USING (batch, work_order)
WHERE change <> 'changed' OR o.order_type IS DISTINCT FROM n.order_type OR o.plan_start IS DISTINCT FROM n.plan_start
