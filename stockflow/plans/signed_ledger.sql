-- uses: enriched_movements
SELECT * EXCLUDE (line_id, loaded_at) FROM enriched_movements WHERE movement IN ('receipt', 'return')
