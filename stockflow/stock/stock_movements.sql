WITH inbound AS MATERIALIZED (
    SELECT l.* FROM receipt_lines l JOIN receipt_headers h USING (store, site, header_id)
    WHERE h.doc_type IN ('CJ_RK_OTHER', 'WGRK')
), outbound AS MATERIALIZED (
    SELECT l.*, h.shift_id FROM dispatch_lines l JOIN dispatch_headers h USING (store, site, header_id)
    WHERE h.doc_type = 'WGTH'
)
SELECT * EXCLUDE (store)
FROM (
    SELECT store, 'receipt' AS movement, p.posting_id AS movement_id, site, l.batch, p.item_code, p.shift_id,
           p.posted_at AS moved_at, p.qty AS quantity
    FROM receipt_postings p JOIN inbound l USING (store, site, line_id)
    UNION ALL
    SELECT store, 'return', p.pick_id, site, l.batch, l.item_code, l.shift_id, p.picked_at, -p.qty
    FROM picks p JOIN outbound l USING (store, site, line_id)
)
WHERE batch IS NOT NULL AND item_code IS NOT NULL AND moved_at IS NOT NULL AND quantity IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY movement, movement_id ORDER BY store = 'live' DESC)
