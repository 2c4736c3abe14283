-- uses: signed_ledger
SELECT company_id, material_id, material_batch, production_line, team_id, org_code, allow_val_range,
       allow_val_range1, min(plan_begin_date) AS plan_begin_date, sum(quantity)::DECIMAL(28, 4) AS quantity,
       sum(hourly_output) AS hourly_output, sum(c_lot_quantity)::DECIMAL(28, 4) AS c_lot_quantity
FROM signed_ledger l
WHERE store = 'live' OR NOT EXISTS (
    SELECT 1 FROM signed_ledger twin
    WHERE twin.store = 'live' AND twin.movement = l.movement AND twin.movement_id = l.movement_id
)
GROUP BY ALL
