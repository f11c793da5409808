-- The five lowest-numbered injury lines.
SELECT * FROM injury_log ORDER BY line_no LIMIT 5
