SELECT p.*, lots.zone_code, lots.owner_code AS stock_owner FROM picks p JOIN lots USING (store, site, lot)
