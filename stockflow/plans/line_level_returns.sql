-- uses: enriched_movements
SELECT * EXCLUDE (store, movement, movement_id, loaded_at)
FROM enriched_movements
WHERE store = 'live' AND movement = 'requested_return'
