SELECT l.store, l.line_id, l.site, l.qty AS line_qty, count(p.pick_id) AS pick_count,
       coalesce(sum(p.qty), 0)::DECIMAL(28, 4) AS picked_qty, (picked_qty - l.qty)::DECIMAL(28, 4) AS difference,
       CASE WHEN pick_count = 0 THEN 'unpicked' WHEN l.qty IS NULL THEN 'no_line_qty'
            WHEN difference < 0 THEN 'short' WHEN difference > 0 THEN 'over' END AS status
FROM dispatch_lines l LEFT JOIN picks p USING (store, site, line_id)
GROUP BY l.store, l.line_id, l.site, l.qty
HAVING status IS NOT NULL
