-- uses: signed_ledger
WITH letters AS (SELECT 'abcdefghijklmnopqrstuvwxyz' AS small, upper(small) AS capital),
loose_receipt_headers AS (
    SELECT store,
           translate(rtrim(COLUMNS('header_id|site|doc_type'), ' '), small, capital)
    FROM receipt_headers, letters
),
loose_receipt_lines AS (
    SELECT store,
           translate(rtrim(COLUMNS('_id|site|batch|_code'), ' '), small, capital)
    FROM receipt_lines, letters
),
loose_receipt_postings AS (
    SELECT store, qty,
           translate(rtrim(COLUMNS('line_id|site|_code|shift_id'), ' '), small, capital)
    FROM receipt_postings, letters
),
loose_dispatch_headers AS (
    SELECT store,
           translate(rtrim(COLUMNS('_id|site|doc_type'), ' '), small, capital)
    FROM dispatch_headers, letters
),
loose_dispatch_lines AS (
    SELECT store,
           translate(rtrim(COLUMNS('_id|site|batch|_code'), ' '), small, capital)
    FROM dispatch_lines, letters
),
loose_picks AS (
    SELECT store, qty,
           translate(rtrim(COLUMNS('line_id|site|lot'), ' '), small, capital)
    FROM picks, letters
),
loose_lots AS (
    SELECT store,
           translate(rtrim(COLUMNS('lot|site|_code'), ' '), small, capital)
    FROM lots, letters
),
loose_batches AS (
    SELECT plan_start,
           translate(rtrim(COLUMNS('batch|order'), ' '), small, capital)
    FROM batches, letters
),
loose_work_orders AS (
    SELECT translate(rtrim(COLUMNS('work_order|valid_flag|_id'), ' '), small, capital)
    FROM work_orders, letters
),
loose_item_master AS (
    SELECT kind,
           translate(rtrim(COLUMNS('_id|site|_code|item_type|prop_'), ' '), small, capital)
    FROM item_master, letters
),
loose_plant_master AS (
    SELECT kind, rate,
           translate(rtrim(COLUMNS('_id|site|_code|cost_class|zone_org|ng_flag'), ' '), small, capital)
    FROM plant_master, letters
),
inbound AS MATERIALIZED (
    SELECT l.* FROM loose_receipt_lines l JOIN loose_receipt_headers h USING (store, site, header_id)
    WHERE h.doc_type IN ('CJ_RK_OTHER', 'WGRK')
      AND (store = 'live' OR (store = 'archive' AND l.shard_site = site AND h.shard_site = site))
),
outbound AS MATERIALIZED (
    SELECT l.*, h.shift_id FROM loose_dispatch_lines l JOIN loose_dispatch_headers h USING (store, site, header_id)
    WHERE h.doc_type = 'WGTH'
      AND (store = 'live' OR (store = 'archive' AND l.shard_site = site AND h.shard_site = site))
),
picked AS MATERIALIZED (
    SELECT p.*, s.owner_code, s.zone_code FROM loose_picks p JOIN loose_lots s USING (store, site, lot)
    WHERE store = 'live' OR (p.shard_site = site AND s.shard_site = site)
),
moved AS (
    SELECT site, l.batch, p.item_code, l.owner_code AS line_owner, p.owner_code AS item_owner,
           p.owner_code AS stock_owner, p.zone_code, p.shift_id, p.qty AS quantity
    FROM loose_receipt_postings p JOIN inbound l USING (store, site, line_id)
    WHERE store = 'live' OR p.shard_site = site
    UNION ALL
    SELECT site, l.batch, l.item_code, l.owner_code, l.owner_code, p.owner_code, p.zone_code, l.shift_id, -p.qty
    FROM picked p JOIN outbound l USING (store, site, line_id)
),
loose_ledger AS (
    SELECT m.site, b.plan_start, m.quantity, if(zone.ng_flag = '0', m.quantity, 0) AS good
    FROM moved m
    JOIN loose_batches b ON b.batch = m.batch
    JOIN loose_plant_master org ON org.kind = 'orgs' AND org.owner_code = m.line_owner
    JOIN loose_item_master listed
      ON listed.kind = 'site_items' AND listed.site = m.site AND listed.item_code = m.item_code
     AND listed.owner_code = m.item_owner
    JOIN loose_item_master goods
      ON goods.kind = 'materials' AND goods.item_type = 'FG' AND goods.site = m.site
     AND goods.item_code = m.item_code AND goods.org_id = org.org_id
    LEFT JOIN loose_work_orders o ON o.work_order = b.work_order AND o.valid_flag = '1'
    LEFT JOIN loose_plant_master line ON line.kind = 'prod_lines' AND line.prod_line_id = o.prod_line_id
    LEFT JOIN loose_item_master cost
           ON cost.kind = 'item_props' AND cost.item_id = goods.item_id AND cost.prop_name = '费用系数'
    LEFT JOIN loose_item_master process
           ON process.kind = 'item_props' AND process.item_id = goods.item_id AND process.prop_name = '工艺分类'
    LEFT JOIN loose_plant_master r ON r.kind = 'rates' AND r.cost_class = cost.prop_value
    LEFT JOIN loose_plant_master shift ON shift.kind = 'shifts' AND shift.shift_id = m.shift_id
    LEFT JOIN loose_plant_master team ON team.kind = 'teams' AND team.team_id = shift.team_id
    LEFT JOIN loose_plant_master zone
           ON zone.kind = 'zones' AND zone.zone_org = m.site AND zone.site = m.site
          AND zone.zone_code = m.zone_code AND zone.owner_code = m.stock_owner
    WHERE b.order_type IN ('OUT_PRODUCT', 'TRIAL_PRODUCT') AND b.plan_start >= TIMESTAMP '2026-01-01'
      AND m.site IN (SELECT site FROM loose_plant_master WHERE kind = 'sites')
)
SELECT translate(rtrim(site, ' '), small, capital) AS site, strftime(plan_start, '%Y-%m') AS month,
       count(*) FILTER (NOT is_loose) AS exact_rows, count(*) FILTER (is_loose) AS loose_rows,
       coalesce(sum(quantity) FILTER (NOT is_loose), 0)::DECIMAL(28, 4) AS exact_quantity,
       coalesce(sum(quantity) FILTER (is_loose), 0)::DECIMAL(28, 4) AS loose_quantity,
       coalesce(sum(good) FILTER (NOT is_loose), 0)::DECIMAL(28, 4) AS exact_good_quantity,
       coalesce(sum(good) FILTER (is_loose), 0)::DECIMAL(28, 4) AS loose_good_quantity
FROM (
    SELECT *, true AS is_loose FROM loose_ledger
    UNION ALL
    SELECT company_id, plan_begin_date, quantity, c_lot_quantity, false FROM signed_ledger
), letters
GROUP BY ALL
