WITH postings AS (
    SELECT DISTINCT store, site, line_id, posting_id, qty,
           struct_pack(item_code, owner_code, qty, zone_code, shift_id) AS content
    FROM receipt_postings
    WHERE site IS NOT NULL AND line_id IS NOT NULL
)
SELECT site, line_id,
       count(*) FILTER (l.content IS NOT DISTINCT FROM a.content) AS same_postings,
       count(*) FILTER (l.store <> a.store AND l.content IS DISTINCT FROM a.content) AS changed_postings,
       count(*) FILTER (a.store IS NULL) AS live_only, count(*) FILTER (l.store IS NULL) AS archive_only,
       sum(l.qty)::DECIMAL(28, 4) AS live_qty, sum(a.qty)::DECIMAL(28, 4) AS archive_qty,
       same_postings = count(*) AS is_identical
FROM (FROM postings WHERE store = 'live') l
FULL JOIN (FROM postings WHERE store = 'archive') a USING (site, line_id, posting_id)
GROUP BY site, line_id
HAVING count(l.store) > 0 AND count(a.store) > 0
