SELECT * FROM dispatch_lines
JOIN (SELECT owner_code, org_id FROM plant_master WHERE kind = 'orgs') USING (owner_code)
JOIN (SELECT item_id, site, org_id, item_code, item_type FROM item_master WHERE kind = 'materials')
    USING (site, org_id, item_code)
