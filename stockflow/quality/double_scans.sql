-- uses: distinct_postings
WITH gaps AS (
    SELECT *, epoch_us(posted_at) - lag(epoch_us(posted_at)) OVER (
        PARTITION BY site, line_id, item_code, qty, zone_code ORDER BY posted_at, posting_id
    ) AS gap
    FROM distinct_postings
    WHERE line_id IS NOT NULL AND posted_at IS NOT NULL
)
SELECT posting_id, site, line_id, qty, gap // 1000000 AS gap_seconds,
       last_value(if(gap <= 10000000, NULL, posting_id) IGNORE NULLS) OVER (
           PARTITION BY site, line_id, item_code, qty, zone_code ORDER BY posted_at, posting_id
       ) AS first_posting_id
FROM gaps
QUALIFY gap <= 10000000
