-- uses: product_inbound
SELECT company_id, material_code, hourly_output, item_rank, running::DOUBLE / whole::DOUBLE AS cumulative_share,
       CASE WHEN (running - hourly_output) * 100 < whole * 80 THEN 'A'
            WHEN (running - hourly_output) * 100 < whole * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER ranking AS item_rank, sum(hourly_output) OVER ranking AS running,
           sum(hourly_output) OVER (PARTITION BY company_id) AS whole
    FROM (SELECT company_id, material_code, sum(hourly_output) AS hourly_output FROM product_inbound GROUP BY ALL)
    WHERE hourly_output > 0
    WINDOW ranking AS (PARTITION BY company_id ORDER BY hourly_output DESC, material_code)
)
