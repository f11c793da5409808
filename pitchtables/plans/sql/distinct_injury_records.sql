-- Injury records equal in every field but line_no, first line kept, copies counted.
SELECT min(line_no) AS line_no, player_name, player_url, team_name, league, season, injury,
       date_from, date_until, days_missed, games_missed, count(*) AS n_copies
FROM injury_log
GROUP BY player_name, player_url, team_name, league, season, injury, date_from, date_until,
         days_missed, games_missed
