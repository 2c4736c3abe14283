WITH states AS (
    SELECT batch, work_order, edited_at, CASE WHEN op <> 'delete' THEN struct_pack(order_type, plan_start) END AS plan
    FROM batch_edits
    WHERE batch IS NOT NULL AND work_order IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY batch, work_order, edited_at ORDER BY edit_id DESC)
), changes AS (
    SELECT * FROM states
    QUALIFY plan IS DISTINCT FROM lag(plan) OVER (PARTITION BY batch, work_order ORDER BY edited_at)
), periods AS (
    SELECT *, lead(edited_at) OVER (PARTITION BY batch, work_order ORDER BY edited_at) AS valid_to FROM changes
)
SELECT batch, work_order, (row_number() OVER (PARTITION BY batch, work_order ORDER BY edited_at))::INTEGER AS version,
       plan.order_type AS order_type, plan.plan_start AS plan_start, edited_at AS valid_from, valid_to
FROM periods
WHERE plan IS NOT NULL
