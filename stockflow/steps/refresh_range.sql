-- uses: format_day
SELECT * FROM format_day WHERE date IS NULL OR date < '2026-01-01' OR order_type IN ('out_product', 'trial_product')
