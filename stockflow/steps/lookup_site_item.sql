SELECT p.*, i.item_name
FROM receipt_postings p JOIN (FROM item_master WHERE kind = 'site_items') i USING (site, item_code, owner_code)
