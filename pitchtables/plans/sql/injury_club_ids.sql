-- Manifest team id of each injury line's club, matched on names trimmed of white space.
WITH names AS (
  SELECT regexp_replace(team_name, '^\s+|\s+$', '', 'g') AS key,
         count(DISTINCT team_id) AS n_ids, min(team_id) AS one_id
  FROM team_manifest GROUP BY 1)
SELECT i.line_no, i.team_name, CASE WHEN n.n_ids = 1 THEN n.one_id END AS team_id,
       coalesce(n.n_ids > 1, false) AS ambiguous
FROM injury_log i LEFT JOIN names n ON n.key = regexp_replace(i.team_name, '^\s+|\s+$', '', 'g')
