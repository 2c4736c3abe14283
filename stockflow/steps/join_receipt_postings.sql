SELECT p.* EXCLUDE (owner_code), p.owner_code AS stock_owner, l.header_id, l.batch, l.owner_code AS line_owner
FROM receipt_postings p JOIN receipt_lines l USING (store, site, line_id)
