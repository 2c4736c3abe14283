WITH headers AS (
    FROM dispatch_headers WHERE store = 'live' AND site IS NOT NULL AND created_at < TIMESTAMP '2026-01-01'
), lines AS (
    FROM dispatch_lines SEMI JOIN headers USING (store, site, header_id)
), picked AS (
    FROM picks SEMI JOIN lines USING (store, site, line_id)
), moved AS (
    SELECT 'dispatch_headers' AS table_name, header_id AS id, site, NULL AS qty FROM headers
    UNION ALL
    SELECT 'dispatch_lines', line_id, site, qty FROM lines
    UNION ALL
    SELECT 'picks', pick_id::VARCHAR, site, qty FROM picked
    UNION ALL
    SELECT 'lots', lot, site, NULL FROM lots SEMI JOIN picked USING (store, site, lot)
), original AS (
    SELECT 'dispatch_headers' AS table_name, header_id AS id, store, shard_site, NULL AS qty FROM dispatch_headers
    UNION ALL
    SELECT 'dispatch_lines', line_id, store, shard_site, qty FROM dispatch_lines
    UNION ALL
    SELECT 'picks', pick_id::VARCHAR, store, shard_site, qty FROM picks
    UNION ALL
    SELECT 'lots', lot, store, shard_site, NULL FROM lots WHERE store <> 'live'
)
SELECT table_name, store, shard_site, count(*) AS row_count, sum(qty)::DECIMAL(28, 4) AS qty
FROM (
    SELECT table_name, store, shard_site, qty FROM original ANTI JOIN moved USING (table_name, id)
    UNION ALL
    SELECT table_name, 'archive', site, qty FROM moved
    UNION ALL
    SELECT 'lots', store, shard_site, NULL FROM lots WHERE store = 'live'
)
GROUP BY ALL
