-- uses: format_day
SELECT * FROM format_day WHERE (plan_start >= TIMESTAMP '2026-01-01') IS NOT TRUE
