SELECT 'receipt_headers' AS table_name, store, site, shard_site, [site, header_id] AS keys, false AS lacks_qty
FROM receipt_headers
UNION ALL
SELECT 'receipt_lines', store, site, shard_site, [site, header_id, line_id, batch, owner_code], false FROM receipt_lines
UNION ALL
SELECT 'receipt_postings', store, site, shard_site, [site, line_id, item_code, owner_code], qty IS NULL
FROM receipt_postings
UNION ALL
SELECT 'dispatch_headers', store, site, shard_site, [site, header_id], false FROM dispatch_headers
UNION ALL
SELECT 'dispatch_lines', store, site, shard_site, [site, header_id, line_id, batch, item_code, owner_code], qty IS NULL
FROM dispatch_lines
UNION ALL
SELECT 'picks', store, site, shard_site, [site, line_id, lot], qty IS NULL FROM picks
UNION ALL
SELECT 'lots', store, site, shard_site, [site, lot, owner_code], false FROM lots
