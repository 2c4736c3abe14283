-- uses: distinct_postings
WITH RECURSIVE used AS (
    SELECT p.posting_id, p.item_code, min(s.team_id) AS team_id, max(z.ng_flag)::INTEGER AS reject
    FROM distinct_postings p
    JOIN plant_master z
      ON z.kind = 'zones' AND z.zone_org = p.site AND z.site = p.site AND z.zone_code = p.zone_code
     AND z.owner_code = p.owner_code AND z.ng_flag IN ('0', '1')
    JOIN plant_master s ON s.kind = 'shifts' AND s.shift_id = p.shift_id AND s.team_id IS NOT NULL
    WHERE p.item_code IS NOT NULL
    GROUP BY ALL
), rated AS (
    SELECT *, avg(reject) OVER () AS overall FROM used
), fitted(step, team_id, postings, rejects, factor) AS (
    SELECT DISTINCT 0, team_id, 0::BIGINT, 0::BIGINT, 1::DOUBLE FROM used
    UNION ALL
    SELECT step + 1, team_id, count(*), sum(reject), (1 + sum(reject)) / (1 + sum(overall * item_factor))
    FROM (
        SELECT step, team_id, reject, overall,
               (1 + sum(reject) OVER item) / (1 + sum(overall * factor) OVER item) AS item_factor
        FROM rated JOIN fitted USING (team_id)
        WHERE step < 10
        WINDOW item AS (PARTITION BY item_code)
    )
    GROUP BY step, team_id
)
SELECT * EXCLUDE (step) FROM fitted WHERE step = 10
