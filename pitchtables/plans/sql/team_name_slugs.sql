-- Each manifest name with every space replaced by a hyphen.
SELECT line_no, team_name, replace(team_name, ' ', '-') AS slug FROM team_manifest
