-- uses: snapshot_diff
SELECT batch, work_order, old_plan_start, new_plan_start,
       if(old_plan_start < TIMESTAMP '2026-01-01', 'counted_twice', 'lost') AS risk,
       count(posting_id) AS postings, coalesce(sum(qty), 0)::DECIMAL(28, 4) AS qty
FROM snapshot_diff
LEFT JOIN (SELECT batch, posting_id, qty FROM receipt_postings JOIN receipt_lines USING (store, site, line_id))
    USING (batch)
WHERE change = 'changed' AND (old_plan_start < TIMESTAMP '2026-01-01') <> (new_plan_start < TIMESTAMP '2026-01-01')
GROUP BY ALL
