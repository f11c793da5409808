-- Club page URL built from id, season and slug, compared with the manifest.
SELECT line_no,
       'https://stats.example/en/squads/' || team_id || '/2025-2026/' || replace(team_name, ' ', '-') || '-Stats' AS built_url,
       ('https://stats.example/en/squads/' || team_id || '/2025-2026/' || replace(team_name, ' ', '-') || '-Stats') = url AS same_as_manifest
FROM team_manifest WHERE team_id IS NOT NULL
