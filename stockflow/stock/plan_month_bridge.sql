-- uses: stock_movements, signed_ledger
WITH dated AS (
    SELECT *, strftime(min(plan_begin_date) OVER (
        PARTITION BY store, company_id, material_id, material_batch, production_line, team_id, org_code,
                     allow_val_range, allow_val_range1), '%Y-%m') AS plan_month
    FROM signed_ledger
), reported AS (
    SELECT movement, movement_id, company_id AS site, plan_month, coalesce(sum(quantity), 0) AS reported,
           row_number() OVER (PARTITION BY movement, movement_id, company_id ORDER BY plan_month) AS turn
    FROM dated
    GROUP BY movement, movement_id, company_id, plan_month
), totals AS (
    SELECT site, plan_month, strftime(moved_at, '%Y-%m') AS moved_month,
           coalesce(sum(quantity) FILTER (coalesce(turn, 1) = 1), 0)::DECIMAL(28, 4) AS stock_quantity,
           coalesce(sum(reported), 0)::DECIMAL(28, 4) AS summary_quantity
    FROM reported FULL JOIN stock_movements USING (movement, movement_id, site)
    GROUP BY 1, 2, 3
)
SELECT *, if(plan_month IS NULL, stock_quantity, 0) AS excluded_quantity,
       if(plan_month IS NULL OR moved_month IS NULL, 0, summary_quantity - stock_quantity)::DECIMAL(28, 4)
           AS repeated_quantity,
       if(moved_month IS NULL, summary_quantity, 0) AS untimed_quantity,
       if(plan_month <> moved_month, stock_quantity, 0) AS other_month_quantity
FROM totals
