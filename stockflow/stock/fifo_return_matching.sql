-- A return and a receipt share the overlap of their ranges of cumulative quantity.
-- uses: stock_movements
WITH ranges AS (
    SELECT *, sum(abs(quantity)) OVER (
               PARTITION BY movement, site, batch, item_code ORDER BY moved_at, movement_id
           ) AS stop, stop - abs(quantity) AS start
    FROM stock_movements
    WHERE if(movement = 'receipt', quantity > 0, quantity < 0)
), shared AS (
    SELECT back.movement_id AS pick_id, source.movement_id AS posting_id, site, batch, item_code,
           (least(back.stop, source.stop) - greatest(back.start, source.start))::DECIMAL(18, 4) AS matched_qty
    FROM ranges back JOIN ranges source USING (site, batch, item_code)
    WHERE back.movement = 'return' AND source.movement = 'receipt'
      AND source.start < back.stop AND back.start < source.stop
)
SELECT * FROM shared
UNION ALL
SELECT movement_id, NULL, site, batch, item_code, (-quantity - coalesce(covered, 0))::DECIMAL(18, 4) AS rest
FROM ranges
LEFT JOIN (SELECT pick_id, sum(matched_qty) AS covered FROM shared GROUP BY ALL) ON pick_id = movement_id
WHERE movement = 'return' AND rest > 0
