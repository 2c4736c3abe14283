-- uses: distinct_postings
WITH RECURSIVE trimmed(item_code, postings, rounds, kept) AS (
    SELECT item_code, count(*), 0, list(qty::DOUBLE)
    FROM distinct_postings
    WHERE item_code IS NOT NULL AND qty > 0
    GROUP BY item_code
    HAVING count(*) >= 20
    UNION ALL
    SELECT item_code, postings, rounds + 1, [x FOR x IN kept IF abs(x - mean) <= 3 * deviation + 1e-6] AS remaining
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS deviation FROM trimmed)
    WHERE len(remaining) < len(kept)
)
SELECT item_code, postings, len(kept) AS kept_postings, rounds, list_avg(kept) AS mean_qty,
       list_stddev_samp(kept) AS stddev_qty, greatest(mean_qty - 3 * stddev_qty, 0) AS lower_limit,
       mean_qty + 3 * stddev_qty AS upper_limit
FROM trimmed
QUALIFY rounds = max(rounds) OVER (PARTITION BY item_code)
