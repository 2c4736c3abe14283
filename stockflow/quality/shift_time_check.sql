-- uses: distinct_postings
SELECT p.posting_id, p.site, p.posted_at, p.shift_id AS booked_shift_id,
       CASE WHEN p.shift_id IS NULL THEN 'missing'
            WHEN p.shift_id IN (SELECT shift_id FROM plant_master WHERE kind = 'shifts') THEN 'wrong_time'
            ELSE 'unknown' END AS problem,
       first(s.shift_id ORDER BY s.starts_at DESC, s.shift_id) AS proposed_shift_id
FROM distinct_postings p
LEFT JOIN (FROM plant_master WHERE kind = 'shifts' AND shift_id IS NOT NULL) s
       ON s.site = p.site AND s.starts_at <= p.posted_at AND p.posted_at < s.ends_at
WHERE p.site IS NOT NULL AND p.posted_at IS NOT NULL
GROUP BY p.posting_id, p.site, p.posted_at, p.shift_id
HAVING count(*) FILTER (s.shift_id = p.shift_id) = 0
