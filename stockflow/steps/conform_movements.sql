SELECT store, site, posting_id AS movement_id, posted_at AS moved_at, qty AS quantity FROM receipt_postings
UNION ALL
SELECT store, site, pick_id, picked_at, -qty FROM picks
