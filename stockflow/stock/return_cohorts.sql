-- uses: stock_movements
WITH starts AS (
    SELECT site, batch, min(moved_at) AS started_at, sum(quantity) AS received, unnest([7, 14, 28, 56]) AS within_days
    FROM stock_movements
    WHERE movement = 'receipt' AND batch <> 'NOBATCH'
    GROUP BY site, batch
), followed AS (
    SELECT *, (
        SELECT coalesce(-sum(quantity), 0) FROM stock_movements m
        WHERE m.movement = 'return' AND m.site = s.site AND m.batch = s.batch
          AND m.moved_at >= s.started_at AND m.moved_at < s.started_at + to_days(s.within_days)
    ) AS returned
    FROM starts s
)
SELECT site, strftime(started_at, '%Y-%m') AS cohort, within_days, count(*) AS batch_count,
       sum(received)::DECIMAL(28, 4) AS received, sum(returned)::DECIMAL(28, 4) AS returned,
       CASE WHEN sum(received) > 0 THEN sum(returned)::DOUBLE / sum(received)::DOUBLE END AS return_rate
FROM followed
GROUP BY site, cohort, within_days
