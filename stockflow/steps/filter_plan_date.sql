SELECT * FROM batches WHERE plan_start >= TIMESTAMP '2026-01-01'
