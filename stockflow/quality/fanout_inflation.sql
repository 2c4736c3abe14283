-- uses: signed_ledger
SELECT company_id, material_code, count(*) FILTER (copy = 1) AS movements,
       count(*) FILTER (copy = 2) AS inflated_movements, count(*) AS ledger_rows, max(copy) AS worst_factor,
       coalesce(sum(quantity), 0)::DECIMAL(28, 4) AS reported_quantity,
       coalesce(sum(quantity) FILTER (copy = 1), 0)::DECIMAL(28, 4) AS single_quantity
FROM (SELECT *, row_number() OVER (PARTITION BY store, movement, movement_id) AS copy FROM signed_ledger)
GROUP BY ALL
HAVING worst_factor > 1
