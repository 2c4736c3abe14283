SELECT p.*, l.header_id, l.batch, l.item_code, l.owner_code AS line_owner, l.created_at
FROM picks p JOIN dispatch_lines l USING (store, site, line_id)
