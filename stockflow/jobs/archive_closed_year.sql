WITH headers AS (
    FROM receipt_headers WHERE store = 'live' AND site IS NOT NULL AND created_at < TIMESTAMP '2026-01-01'
), lines AS (
    FROM receipt_lines SEMI JOIN headers USING (store, site, header_id)
), moved AS (
    SELECT 'receipt_headers' AS table_name, header_id AS id, site, NULL AS qty FROM headers
    UNION ALL
    SELECT 'receipt_lines', line_id, site, NULL FROM lines
    UNION ALL
    SELECT 'receipt_postings', posting_id::VARCHAR, site, qty
    FROM receipt_postings SEMI JOIN lines USING (store, site, line_id)
), original AS (
    SELECT 'receipt_headers' AS table_name, header_id AS id, store, shard_site, NULL AS qty FROM receipt_headers
    UNION ALL
    SELECT 'receipt_lines', line_id, store, shard_site, NULL FROM receipt_lines
    UNION ALL
    SELECT 'receipt_postings', posting_id::VARCHAR, store, shard_site, qty FROM receipt_postings
)
SELECT table_name, store, shard_site, count(*) AS row_count, sum(qty)::DECIMAL(28, 4) AS qty
FROM (
    SELECT table_name, store, shard_site, qty FROM original ANTI JOIN moved USING (table_name, id)
    UNION ALL
    SELECT table_name, 'archive', site, qty FROM moved
)
GROUP BY ALL
