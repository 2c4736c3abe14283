-- uses: stock_movements
SELECT site, item_code, day, received, returned,
       (sum(net) OVER history)::DECIMAL(28, 4) AS balance,
       (day - lag(day) OVER history - 1)::INTEGER AS idle_days
FROM (
    SELECT site, item_code, moved_at::DATE AS day, sum(quantity) AS net,
           sum(if(movement = 'receipt', quantity, 0))::DECIMAL(28, 4) AS received,
           sum(if(movement = 'return', -quantity, 0))::DECIMAL(28, 4) AS returned
    FROM stock_movements
    GROUP BY ALL
)
WINDOW history AS (PARTITION BY site, item_code ORDER BY day)
