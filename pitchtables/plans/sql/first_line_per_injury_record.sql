-- Each distinct injury record with the lowest line number holding it.
SELECT min(line_no) AS line_no, player_name, player_url, team_name, league, season, injury,
       date_from, date_until, days_missed, games_missed
FROM injury_log
GROUP BY player_name, player_url, team_name, league, season, injury, date_from, date_until,
         days_missed, games_missed
