SELECT * FROM receipt_postings
WHERE store = 'archive' AND shard_site IN (SELECT site FROM plant_master WHERE kind = 'sites')
