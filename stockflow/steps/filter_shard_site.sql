SELECT * FROM receipt_postings WHERE store = 'live' OR (store = 'archive' AND shard_site = site)
