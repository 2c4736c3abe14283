-- uses: distinct_postings
WITH centred AS (
    SELECT posting_id, item_code, qty, median(qty::DECIMAL(28, 8)) OVER item AS centre
    FROM distinct_postings
    WHERE item_code IS NOT NULL AND qty > 0
    WINDOW item AS (PARTITION BY item_code)
    QUALIFY count(*) OVER item >= 20
), scaled AS (
    SELECT *, median(abs(qty - centre)) OVER (PARTITION BY item_code) AS spread FROM centred
)
SELECT posting_id, item_code, qty, centre::DOUBLE AS median_qty, spread::DOUBLE AS mad_qty,
       (qty - centre)::DOUBLE / spread::DOUBLE AS score
FROM scaled
WHERE spread > 0 AND abs(qty - centre) > 10 * spread
