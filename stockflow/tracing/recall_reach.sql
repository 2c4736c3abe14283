WITH RECURSIVE memberships AS (
    SELECT batch, [work_order] AS hub FROM batches WHERE work_order <> ''
    UNION
    SELECT batch, [site, lot] FROM picks JOIN dispatch_lines USING (store, site, line_id) WHERE lot <> ''
), links AS (
    SELECT DISTINCT a.batch, b.batch AS other
    FROM memberships a JOIN memberships b USING (hub)
    WHERE b.batch NOT IN ('', 'NOBATCH')
), reached(batch, hops, source_batch) USING KEY (batch) AS (
    SELECT DISTINCT batch, 0, batch FROM batches WHERE order_type = 'rework' AND batch NOT IN ('', 'NOBATCH')
    UNION ALL
    SELECT other, min(hops) + 1, min(source_batch)
    FROM reached JOIN links USING (batch)
    WHERE other NOT IN (SELECT batch FROM recurring.reached)
    GROUP BY other
)
SELECT * FROM reached
