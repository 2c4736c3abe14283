SELECT *, strftime(plan_start, '%Y-%m-%d') AS date FROM batches
