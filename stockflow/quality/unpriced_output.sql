-- uses: signed_ledger
SELECT company_id, material_id, material_code, allow_val_range,
       CASE WHEN allow_val_range IS NULL THEN 'no_cost_class'
            WHEN allow_val_range IN (SELECT cost_class FROM plant_master WHERE kind = 'rates') THEN 'null_rate'
            ELSE 'unknown_cost_class' END AS reason,
       count(*) AS row_count, sum(quantity)::DECIMAL(28, 4) AS quantity,
       min(plan_begin_date) AS first_plan_date, max(plan_begin_date) AS last_plan_date
FROM signed_ledger
WHERE quantity IS NOT NULL AND hourly_output IS NULL
GROUP BY company_id, material_id, material_code, allow_val_range
