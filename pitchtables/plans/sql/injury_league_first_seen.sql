-- Distinct league values as written, NULL included, with first line and line count.
SELECT league, min(line_no) AS first_line_no, count(*) AS n_rows
FROM injury_log GROUP BY league ORDER BY first_line_no
