-- Every text field of the injury log with outer white space removed.
SELECT line_no,
       regexp_replace(player_name, '^[\s\x{a0}]+|[\s\x{a0}]+$', '', 'g') AS player_name,
       regexp_replace(player_url, '^[\s\x{a0}]+|[\s\x{a0}]+$', '', 'g') AS player_url,
       regexp_replace(team_name, '^[\s\x{a0}]+|[\s\x{a0}]+$', '', 'g') AS team_name,
       regexp_replace(league, '^[\s\x{a0}]+|[\s\x{a0}]+$', '', 'g') AS league,
       regexp_replace(season, '^[\s\x{a0}]+|[\s\x{a0}]+$', '', 'g') AS season,
       regexp_replace(injury, '^[\s\x{a0}]+|[\s\x{a0}]+$', '', 'g') AS injury,
       regexp_replace(date_from, '^[\s\x{a0}]+|[\s\x{a0}]+$', '', 'g') AS date_from,
       regexp_replace(date_until, '^[\s\x{a0}]+|[\s\x{a0}]+$', '', 'g') AS date_until,
       regexp_replace(days_missed, '^[\s\x{a0}]+|[\s\x{a0}]+$', '', 'g') AS days_missed,
       regexp_replace(games_missed, '^[\s\x{a0}]+|[\s\x{a0}]+$', '', 'g') AS games_missed
FROM injury_log
