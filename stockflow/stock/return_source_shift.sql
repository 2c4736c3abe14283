-- uses: stock_movements
SELECT back.movement_id AS pick_id, back.site, back.batch, back.item_code, back.moved_at AS returned_at,
       source.movement_id AS posting_id, source.shift_id,
       (epoch_us(back.moved_at) - epoch_us(source.moved_at)) // 1000000 AS age_seconds
FROM (SELECT * FROM stock_movements WHERE movement = 'return') back
LEFT JOIN (SELECT * FROM stock_movements WHERE movement = 'receipt' AND quantity > 0) source
       ON source.site = back.site AND source.batch = back.batch AND source.item_code = back.item_code
      AND source.moved_at <= back.moved_at
QUALIFY 1 = row_number() OVER (PARTITION BY back.movement_id ORDER BY source.moved_at DESC, source.movement_id DESC)
