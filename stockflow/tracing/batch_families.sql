WITH RECURSIVE links AS (
    SELECT DISTINCT a.batch, b.batch AS other FROM batches a JOIN batches b USING (work_order) WHERE b.batch IS NOT NULL
), reachable(batch, other) AS (
    SELECT batch, batch FROM batches WHERE batch IS NOT NULL
    UNION
    SELECT r.batch, l.other FROM reachable r JOIN links l ON l.batch = r.other
), members AS (
    SELECT batch, min(other) AS family_id FROM reachable GROUP BY batch
)
SELECT * FROM members
JOIN (
    SELECT family_id, count(DISTINCT batch) AS family_batches, count(DISTINCT work_order) AS family_work_orders
    FROM members JOIN batches USING (batch)
    GROUP BY family_id
) USING (family_id)
