SELECT * FROM batches
WHERE batch IS NOT NULL AND work_order IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY batch, work_order ORDER BY plan_start NULLS LAST, order_type NULLS LAST)
