-- uses: stock_movements
SELECT site, month, count(*) AS batch_count, count(*) FILTER (hours < 0) AS early_batches,
       quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours, max(hours) AS max_hours
FROM (
    SELECT site, batch, strftime(min(plan_start), '%Y-%m') AS month,
           (epoch_us(min(moved_at)) - epoch_us(min(plan_start))) / 3600e6 AS hours
    FROM stock_movements JOIN batches USING (batch)
    WHERE movement = 'receipt' AND batch <> 'NOBATCH' AND plan_start IS NOT NULL
      AND order_type IN ('out_product', 'trial_product')
    GROUP BY site, batch
)
GROUP BY ALL
