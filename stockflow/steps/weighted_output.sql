-- uses: signed_ledger
SELECT company_id, material_id, material_batch, production_line, team_id, org_code, allow_val_range, allow_val_range1,
       sum(hourly_output) AS hourly_output
FROM signed_ledger
GROUP BY ALL
