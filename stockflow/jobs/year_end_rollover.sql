-- Closing a year only changes the store of the movements whose document was created in it.
-- uses: enriched_movements
WITH closed AS (
    SELECT 'receipt' AS movement, store, line_id, year(h.created_at) AS created_in
    FROM receipt_lines JOIN receipt_headers h USING (store, site, header_id)
    UNION ALL
    SELECT 'return', store, line_id, year(h.created_at)
    FROM dispatch_lines JOIN dispatch_headers h USING (store, site, header_id)
), summary AS (
    SELECT CASE WHEN store = 'archive' THEN '2025' WHEN created_in = 2026 THEN '2026' ELSE 'live' END AS source,
           company_id, material_id, material_batch, production_line, team_id, org_code, allow_val_range,
           allow_val_range1, strftime(min(plan_begin_date), '%Y-%m-%d') AS date, sum(quantity) AS quantity,
           sum(hourly_output) AS hourly_output, sum(c_lot_quantity) AS c_lot_quantity
    FROM enriched_movements JOIN closed USING (movement, store, line_id)
    GROUP BY ALL
)
SELECT source, company_id, date, count(*) AS row_count, sum(quantity)::DECIMAL(28, 4) AS quantity,
       sum(hourly_output) AS hourly_output, sum(c_lot_quantity)::DECIMAL(28, 4) AS c_lot_quantity
FROM summary
GROUP BY ALL
