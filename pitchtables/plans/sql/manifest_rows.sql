-- The manifest exactly as stored.
SELECT line_no, team_name, team_id, url FROM team_manifest
