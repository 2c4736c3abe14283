-- uses: signed_ledger
SELECT DISTINCT ON (1, 2, 3, 4, 5, 6, 7, 8)
       company_id, material_id, material_batch, production_line, team_id, org_code, allow_val_range, allow_val_range1,
       plan_begin_date, material_code, material_name, material_type, team_code, team_name, org_name, company_code,
       company_name, workorder_type
FROM signed_ledger
ORDER BY ALL NULLS FIRST
