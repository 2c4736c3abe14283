-- uses: base_plan
WITH deciding AS (
    SELECT * FROM batch_edits
    WHERE batch IS NOT NULL AND work_order IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY batch, work_order ORDER BY edited_at DESC, edit_id DESC)
)
SELECT batch, work_order, order_type, plan_start, edit_id AS last_edit_id FROM deciding WHERE op <> 'delete'
UNION ALL
SELECT batch, work_order, order_type, plan_start, NULL FROM base_plan ANTI JOIN deciding USING (batch, work_order)
