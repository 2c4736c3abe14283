-- uses: document_rows
SELECT table_name, store, outcome, count(*) AS row_count
FROM (
    SELECT *, CASE WHEN list_bool_or([k IS NULL OR trim(k, ' ') = '' FOR k IN keys]) THEN 'missing_key'
                   WHEN store = 'archive' AND shard_site IS DISTINCT FROM site THEN 'wrong_shard'
                   WHEN lacks_qty THEN 'missing_qty' ELSE 'accepted' END AS outcome
    FROM document_rows
)
GROUP BY ALL
