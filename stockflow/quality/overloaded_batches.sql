SELECT batch, (row_number() OVER (ORDER BY line_rows * plan_rows DESC, batch))::INTEGER AS batch_rank,
       line_rows, plan_rows, line_rows * plan_rows AS matched_rows, site_count,
       line_rows * plan_rows / sum(line_rows * plan_rows) OVER () AS share
FROM (
    SELECT batch, count(*) AS line_rows, count(DISTINCT site) AS site_count
    FROM (SELECT batch, site FROM receipt_lines UNION ALL SELECT batch, site FROM dispatch_lines)
    GROUP BY batch
)
JOIN (SELECT batch, count(*) AS plan_rows FROM batches GROUP BY batch) USING (batch)
QUALIFY batch_rank <= 100
