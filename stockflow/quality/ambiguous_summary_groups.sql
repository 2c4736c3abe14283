-- uses: signed_ledger
SELECT store, company_id, material_id, material_batch, production_line, team_id, org_code, allow_val_range,
       allow_val_range1,
       count(DISTINCT struct_pack(plan_begin_date, material_code, material_name, material_type, team_code, team_name,
                                  org_name, company_code, company_name, workorder_type)) AS variants,
       min(plan_begin_date) AS first_plan_date, max(plan_begin_date) AS last_plan_date,
       count(DISTINCT workorder_type) AS order_types, coalesce(sum(quantity), 0)::DECIMAL(28, 4) AS quantity,
       coalesce(sum(quantity) FILTER (plan_begin_date::DATE > first_day), 0)::DECIMAL(28, 4) AS later_day_quantity
FROM (
    SELECT *, min(plan_begin_date::DATE) OVER (
        PARTITION BY store, company_id, material_id, material_batch, production_line, team_id, org_code,
                     allow_val_range, allow_val_range1
    ) AS first_day
    FROM signed_ledger
)
GROUP BY ALL
HAVING variants > 1
