-- with: json_bodies
-- Every element of a schedule's lists of games, valid or not.
WITH listed AS (
    SELECT payload_id, feed, fetched_at, unnest(elements) AS game,
           (generate_subscripts(elements, 1) - 1)::INTEGER AS pos
    FROM (SELECT *, json_extract(document, '$.dates[*].games[*]') AS elements
          FROM json_bodies WHERE feed = 'mlb_schedule')
), fields AS (
    SELECT * EXCLUDE (game),
           json_exists(game, '$.gamePk') IS TRUE AS has_number,
           json_exists(game, '$.gameDate') IS TRUE AS has_start,
           game ->> '$.gameDate' AS start_text,
           CASE WHEN regexp_full_match(
               start_text, '\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)')
               THEN try_cast(
                   regexp_replace(start_text, '(T\d\d:\d\d)([Z+-])', '\1:00\2') AS TIMESTAMPTZ)
           END AS start_ts,
           game ->> '$.officialDate' AS day_text,
           CASE WHEN regexp_full_match(day_text, '\d{4}-\d\d-\d\d') AND day_text >= '0001'
               THEN try_cast(day_text AS DATE) END AS official_date,
           game ->> '$.teams.home.team.name' AS home_team,
           game ->> '$.teams.away.team.name' AS away_team,
           json_extract(game, '$.teams.home.probablePitcher') AS home_starter,
           json_extract(game, '$.teams.away.probablePitcher') AS away_starter,
           coalesce(game ->> '$.status.detailedState', 'Unknown') AS status
    FROM listed
)
SELECT *,
       regexp_matches(home_team, '[^\s\v\x85\pZ]') IS TRUE AS has_home,
       regexp_matches(away_team, '[^\s\v\x85\pZ]') IS TRUE AS has_away,
       has_number AND has_start AND official_date IS NOT NULL AND has_home AND has_away AS is_valid,
       coalesce(strftime(start_ts AT TIME ZONE 'UTC' - INTERVAL 6 HOUR, '%-I:%M%p'), 'TBD')
           AS start_time,
       upper(strftime(official_date, '%a %b %d')) AS game_date,
       away_team || '@' || home_team || ' ' || start_time AS game_id,
       if(len(json_keys(away_starter)) > 0 AND NOT json_exists(away_starter, '$.fullName'),
          'TBD', away_starter ->> '$.fullName') AS away_pitcher,
       if(len(json_keys(home_starter)) > 0 AND NOT json_exists(home_starter, '$.fullName'),
          'TBD', home_starter ->> '$.fullName') AS home_pitcher
FROM fields
