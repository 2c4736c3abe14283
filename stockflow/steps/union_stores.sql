SELECT * REPLACE (if(store = 'live', NULL, shard_site) AS shard_site) FROM picks WHERE store IN ('live', 'archive')
