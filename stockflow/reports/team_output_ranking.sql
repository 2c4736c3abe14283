-- uses: product_inbound
WITH teams AS (
    SELECT company_id, left(date, 7) AS month, team_code, count(DISTINCT team_id) AS shift_count,
           sum(quantity)::DECIMAL(28, 4) AS quantity, sum(hourly_output) AS hourly_output
    FROM product_inbound
    WHERE team_code IS NOT NULL
    GROUP BY ALL
)
SELECT t.*,
       (rank() OVER (
           PARTITION BY t.company_id, t.month ORDER BY t.hourly_output DESC NULLS LAST
       ))::INTEGER AS output_rank,
       t.hourly_output - past.hourly_output AS output_change
FROM teams t
LEFT JOIN teams past
       ON past.company_id = t.company_id AND past.team_code = t.team_code
      AND past.month = strftime((t.month || '-01')::DATE - 1, '%Y-%m')
