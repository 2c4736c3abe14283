-- Receipts, picked returns and requested returns of both stores, one row per combination of matches.
-- uses: batch_plans, finished_goods_catalog
WITH inbound AS MATERIALIZED (
    SELECT l.*, l.shard_site = site AND h.shard_site = site AS in_own_shard
    FROM receipt_lines l JOIN receipt_headers h USING (store, site, header_id)
    WHERE h.doc_type IN ('CJ_RK_OTHER', 'WGRK')
), outbound AS MATERIALIZED (
    SELECT l.*, h.shift_id, l.shard_site = site AND h.shard_site = site AS in_own_shard
    FROM dispatch_lines l JOIN dispatch_headers h USING (store, site, header_id)
    WHERE h.doc_type = 'WGTH'
), picked AS MATERIALIZED (
    SELECT p.*, lots.owner_code, lots.zone_code, p.shard_site = site AND lots.shard_site = site AS in_own_shard
    FROM picks p JOIN lots USING (store, site, lot)
), moved AS (
    SELECT store, 'receipt' AS movement, p.posting_id AS movement_id, line_id, p.loaded_at, site, l.batch,
           p.item_code, l.owner_code AS line_owner, p.owner_code AS item_owner, p.owner_code AS stock_owner,
           p.zone_code, p.shift_id, p.qty AS quantity, p.shard_site = site AND l.in_own_shard AS in_own_shard
    FROM receipt_postings p JOIN inbound l USING (store, site, line_id)
    UNION ALL
    SELECT store, 'return', p.pick_id, line_id, p.loaded_at, site, l.batch, l.item_code,
           l.owner_code, l.owner_code, p.owner_code, p.zone_code, l.shift_id, -p.qty, p.in_own_shard AND l.in_own_shard
    FROM picked p JOIN outbound l USING (store, site, line_id)
    UNION ALL
    SELECT store, 'requested_return', NULL, line_id, NULL, site, batch, item_code,
           owner_code, owner_code, owner_code, zone_code, shift_id, -qty, in_own_shard
    FROM outbound
)
SELECT m.store, m.movement, m.movement_id, m.line_id, m.loaded_at,
       m.site AS company_id, goods.material_code, listed.item_name AS material_name, goods.material_id,
       goods.material_type, plan.material_batch, m.quantity, plan.production_line,
       shift.shift_id AS team_id, team.team_code, team.team_name,
       m.line_owner AS org_code, org.org_name, org.company_code, org.company_name,
       goods.allow_val_range, goods.allow_val_range1,
       (m.quantity::DECIMAL(19, 4) * goods.rate)::DECIMAL(31, 10) AS hourly_output,
       if(zone.ng_flag = '0', m.quantity, 0)::DECIMAL(18, 4) AS c_lot_quantity,
       plan.plan_begin_date, plan.workorder_type
FROM moved m
JOIN batch_plans plan ON plan.material_batch = m.batch
JOIN plant_master org ON org.kind = 'orgs' AND org.owner_code = m.line_owner
JOIN item_master listed
  ON listed.kind = 'site_items' AND listed.site = m.site AND listed.item_code = m.item_code
 AND listed.owner_code = m.item_owner
JOIN finished_goods_catalog goods
  ON goods.site = m.site AND goods.material_code = m.item_code AND goods.org_id = org.org_id
LEFT JOIN plant_master shift ON shift.kind = 'shifts' AND shift.shift_id = m.shift_id
LEFT JOIN plant_master team ON team.kind = 'teams' AND team.team_id = shift.team_id
LEFT JOIN plant_master zone
       ON zone.kind = 'zones' AND zone.zone_org = m.site AND zone.site = m.site
      AND zone.zone_code = m.zone_code AND zone.owner_code = m.stock_owner
WHERE (m.store = 'live' OR (m.store = 'archive' AND m.in_own_shard))
  AND m.site IN (SELECT site FROM plant_master WHERE kind = 'sites')
