SELECT check_name, key_1, key_2, key_3, count(*) AS row_count, sum(qty)::DECIMAL(28, 4) AS qty
FROM (
    SELECT 'line' AS check_name, store AS key_1, site AS key_2, line_id AS key_3, qty
    FROM receipt_postings ANTI JOIN receipt_lines USING (store, site, line_id)
    UNION ALL
    SELECT 'item', site, item_code, owner_code, qty
    FROM receipt_postings ANTI JOIN (FROM item_master WHERE kind = 'site_items') USING (site, item_code, owner_code)
    UNION ALL
    SELECT 'owner', owner_code, NULL, NULL, qty
    FROM receipt_postings ANTI JOIN (FROM plant_master WHERE kind = 'orgs') USING (owner_code)
    UNION ALL
    SELECT 'shift', shift_id, NULL, NULL, qty
    FROM receipt_postings ANTI JOIN (FROM plant_master WHERE kind = 'shifts') USING (shift_id)
    UNION ALL
    SELECT 'zone', site, zone_code, owner_code, qty
    FROM receipt_postings
    ANTI JOIN (FROM plant_master WHERE kind = 'zones' AND zone_org = site) USING (site, zone_code, owner_code)
    UNION ALL
    SELECT 'lot', store, site, lot, qty FROM picks ANTI JOIN lots USING (store, site, lot)
)
GROUP BY ALL
