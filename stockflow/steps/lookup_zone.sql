SELECT p.*, z.ng_flag
FROM receipt_postings p
LEFT JOIN (FROM plant_master WHERE kind = 'zones' AND zone_org = site) z USING (site, zone_code, owner_code)
