WITH movements AS (
    SELECT source, site, (loaded_at::DATE - moved_at::DATE)::INTEGER AS days_late
    FROM (
        SELECT 'posting' AS source, posting_id AS id, store, site, posted_at AS moved_at, loaded_at
        FROM receipt_postings
        UNION ALL
        SELECT 'pick', pick_id, store, site, picked_at, loaded_at FROM picks
    )
    QUALIFY 1 = row_number() OVER (PARTITION BY source, id ORDER BY store = 'live' DESC)
)
SELECT DISTINCT source, site, days_late, count(*) OVER (PARTITION BY source, site, days_late) AS row_count,
       cume_dist() OVER (PARTITION BY source, site ORDER BY days_late) AS cumulative_share
FROM movements
WHERE site IS NOT NULL AND days_late IS NOT NULL
