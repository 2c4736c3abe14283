SELECT item_id, site, org_id, item_code, item_type FROM item_master WHERE kind = 'materials' AND item_type = 'FG'
