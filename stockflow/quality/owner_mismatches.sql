WITH picked AS MATERIALIZED (SELECT picks.*, lots.owner_code FROM picks JOIN lots USING (store, site, lot))
SELECT source, site, line_owner, stock_owner, count(*) AS row_count, sum(qty)::DECIMAL(28, 4) AS qty
FROM (
    SELECT 'posting' AS source, site, l.owner_code AS line_owner, p.owner_code AS stock_owner, p.qty
    FROM receipt_postings p JOIN receipt_lines l USING (store, site, line_id)
    UNION ALL
    SELECT 'pick', site, l.owner_code, p.owner_code, p.qty
    FROM picked p JOIN dispatch_lines l USING (store, site, line_id)
)
WHERE line_owner IS DISTINCT FROM stock_owner
GROUP BY ALL
