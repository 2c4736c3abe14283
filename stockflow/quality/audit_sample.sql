-- uses: distinct_postings
SELECT posting_id, site, month, item_code, qty, count(*) OVER stratum AS stratum_size,
       stratum_size / least(stratum_size, 25) AS weight
FROM (SELECT *, strftime(posted_at, '%Y-%m') AS month FROM distinct_postings)
WHERE site IS NOT NULL AND month IS NOT NULL
WINDOW stratum AS (PARTITION BY site, month)
QUALIFY row_number() OVER (stratum ORDER BY sha256('audit:' || posting_id)) <= 25
