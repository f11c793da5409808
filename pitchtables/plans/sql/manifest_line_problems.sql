-- Each manifest line's first problem: no_id, bad_id, url_mismatch, repeat.
SELECT line_no, team_name, team_id, url, problem, problem IS NULL AS valid FROM (
  SELECT *, CASE
      WHEN team_id IS NULL THEN 'no_id'
      WHEN NOT regexp_full_match(team_id, '[0-9a-f]{8}') THEN 'bad_id'
      WHEN position('/en/squads/' || team_id || '/' IN url) = 0 THEN 'url_mismatch'
      WHEN line_no > min(line_no) OVER (PARTITION BY team_name, team_id, url) THEN 'repeat'
    END AS problem
  FROM team_manifest)
