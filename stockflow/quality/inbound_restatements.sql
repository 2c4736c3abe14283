-- uses: enriched_movements
SELECT company_id, material_code, strftime(plan_begin_date, '%Y-%m') AS month, count(*) FILTER (is_late) AS late_rows,
       coalesce(sum(quantity) FILTER (NOT is_late), 0)::DECIMAL(28, 4) AS closed_quantity,
       coalesce(sum(quantity) FILTER (is_late), 0)::DECIMAL(28, 4) AS late_quantity,
       coalesce(sum(quantity), 0)::DECIMAL(28, 4) AS final_quantity, max(loaded_at) AS last_loaded_at
FROM (
    SELECT *, loaded_at >= date_trunc('month', plan_begin_date) + INTERVAL 1 MONTH AS is_late
    FROM enriched_movements
    WHERE movement IN ('receipt', 'return')
)
GROUP BY ALL
HAVING late_rows > 0
