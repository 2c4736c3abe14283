-- DuckDB's own edit distance counts bytes, so one edit is tested position by position.
WITH letters AS (SELECT 'abcdefghijklmnopqrstuvwxyz' AS small, upper(small) AS capital),
known AS (
    SELECT DISTINCT site, item_code, translate(trim(item_code, ' '), small, capital) AS k
    FROM item_master, letters
    WHERE kind = 'site_items' AND item_code IS NOT NULL
), typed AS (
    SELECT site, item_code, translate(trim(item_code, ' '), small, capital) AS t, count(*) AS row_count
    FROM (FROM receipt_postings ANTI JOIN known USING (site, item_code)), letters
    WHERE site IS NOT NULL AND item_code IS NOT NULL
    GROUP BY ALL
), near AS (
    SELECT site, typed.item_code, known.item_code AS candidate, (t <> k)::INTEGER AS edits
    FROM typed JOIN known USING (site)
    WHERE abs(length(t) - length(k)) <= 1 AND list_bool_or([
        left(t, i) = left(k, i) AND (
            substr(t, i + 2) = substr(k, i + 2)
            OR substr(t, i + 2) = substr(k, i + 1) OR substr(t, i + 1) = substr(k, i + 2)
        ) FOR i IN range(length(t) + 1)
    ])
)
SELECT site, item_code, row_count, count(candidate) AS candidate_count,
       first(candidate ORDER BY edits, candidate) AS suggested_code, min(edits) AS distance
FROM typed LEFT JOIN near USING (site, item_code)
GROUP BY ALL
