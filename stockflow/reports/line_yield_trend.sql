-- uses: product_inbound
WITH days AS (
    SELECT company_id, production_line, date::DATE AS day, coalesce(sum(quantity), 0)::DECIMAL(28, 4) AS quantity,
           coalesce(sum(c_lot_quantity), 0)::DECIMAL(28, 4) AS good_quantity
    FROM product_inbound
    WHERE production_line IS NOT NULL
    GROUP BY ALL
)
SELECT d.*, CASE WHEN d.quantity > 0 THEN d.good_quantity::DOUBLE / d.quantity::DOUBLE END AS day_yield,
       sum(w.quantity)::DECIMAL(28, 4) AS week_quantity,
       CASE WHEN sum(w.quantity) > 0 THEN sum(w.good_quantity)::DOUBLE / sum(w.quantity)::DOUBLE END AS week_yield
FROM days d
JOIN days w
  ON w.company_id = d.company_id AND w.production_line = d.production_line AND w.day BETWEEN d.day - 6 AND d.day
GROUP BY ALL
