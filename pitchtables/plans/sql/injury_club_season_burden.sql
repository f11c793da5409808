-- Per manifest club id and season: de-duplicated typed injury records, distinct
-- players and days missed; clubs matched on trimmed names with one agreed id.
WITH typed AS (
WITH t AS (
  SELECT line_no,
         nullif(regexp_replace(player_name, '^[\s\x{a0}]+|[\s\x{a0}]+$', '', 'g'), '') AS player_name,
         nullif(regexp_replace(player_url, '^[\s\x{a0}]+|[\s\x{a0}]+$', '', 'g'), '') AS player_url,
         nullif(regexp_replace(team_name, '^[\s\x{a0}]+|[\s\x{a0}]+$', '', 'g'), '') AS team_name,
         nullif(regexp_replace(league, '^[\s\x{a0}]+|[\s\x{a0}]+$', '', 'g'), '') AS league,
         nullif(regexp_replace(season, '^[\s\x{a0}]+|[\s\x{a0}]+$', '', 'g'), '') AS season,
         nullif(regexp_replace(injury, '^[\s\x{a0}]+|[\s\x{a0}]+$', '', 'g'), '') AS injury,
         nullif(regexp_replace(date_from, '^[\s\x{a0}]+|[\s\x{a0}]+$', '', 'g'), '') AS date_from,
         nullif(regexp_replace(date_until, '^[\s\x{a0}]+|[\s\x{a0}]+$', '', 'g'), '') AS date_until,
         nullif(regexp_replace(days_missed, '^[\s\x{a0}]+|[\s\x{a0}]+$', '', 'g'), '') AS days_missed,
         nullif(regexp_replace(games_missed, '^[\s\x{a0}]+|[\s\x{a0}]+$', '', 'g'), '') AS games_missed
  FROM injury_log
  WHERE line_no IN (SELECT min(line_no) FROM injury_log GROUP BY player_name, player_url, team_name,
                    league, season, injury, date_from, date_until, days_missed, games_missed)),
d AS (
  SELECT *,
    CASE WHEN regexp_full_match(date_from, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date_from, '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(date_from, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(date_from, '%d/%m/%Y') AS DATE)
         WHEN regexp_full_match(date_from, '[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}') THEN CAST(try_strptime(date_from, '%b %d, %Y') AS DATE)
    END AS d_from,
    CASE WHEN regexp_full_match(date_until, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date_until, '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(date_until, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(date_until, '%d/%m/%Y') AS DATE)
         WHEN regexp_full_match(date_until, '[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}') THEN CAST(try_strptime(date_until, '%b %d, %Y') AS DATE)
    END AS d_until
  FROM t)
SELECT line_no, player_name,
       nullif(regexp_extract(player_url, '/en/players/([0-9a-f]{8})/', 1), '') AS player_id,
       team_name, league,
       CASE WHEN regexp_full_match(season, '[0-9]{2}/[0-9]{2}')
            THEN '20' || substr(season, 1, 2) || '-20' || substr(season, 4, 2) ELSE season END AS season,
       injury, d_from AS date_from, d_until AS date_until,
       TRY_CAST(replace(nullif(regexp_extract(days_missed, '^([0-9]{1,3}(,[0-9]{3})+|[0-9]+)', 1), ''), ',', '') AS BIGINT) AS days_missed,
       TRY_CAST(replace(nullif(regexp_extract(games_missed, '^([0-9]{1,3}(,[0-9]{3})+|[0-9]+)', 1), ''), ',', '') AS BIGINT) AS games_missed,
       d_from IS NOT NULL AND NOT coalesce(d_until < d_from, false) AS valid
FROM d
),
names AS (
  SELECT regexp_replace(team_name, '^[\s\x{a0}]+|[\s\x{a0}]+$', '', 'g') AS key,
         count(DISTINCT team_id) AS n_ids, min(team_id) AS one_id
  FROM team_manifest GROUP BY 1),
ids AS (
  SELECT i.line_no, n.one_id AS team_id FROM injury_log i
  JOIN names n ON n.key = regexp_replace(i.team_name, '^[\s\x{a0}]+|[\s\x{a0}]+$', '', 'g')
  WHERE n.n_ids = 1)
SELECT ids.team_id, typed.season, count(*) AS n_records,
       count(DISTINCT typed.player_name) AS n_players, sum(typed.days_missed) AS total_days
FROM typed JOIN ids ON ids.line_no = typed.line_no
GROUP BY 1, 2
