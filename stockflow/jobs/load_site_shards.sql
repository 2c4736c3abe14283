-- uses: document_rows
SELECT table_name, shard_site, count(store) AS rows_read, count(*) FILTER (site = shard_site) AS rows_kept,
       rows_read - rows_kept AS rows_misfiled
FROM (
    SELECT DISTINCT site AS shard_site, unnest([
        'receipt_headers', 'receipt_lines', 'receipt_postings', 'dispatch_headers', 'dispatch_lines', 'picks', 'lots'
    ]) AS table_name
    FROM plant_master
    WHERE kind = 'sites' AND site IS NOT NULL
)
LEFT JOIN (FROM document_rows WHERE store = 'archive') USING (table_name, shard_site)
GROUP BY table_name, shard_site
