-- with: json_bodies
-- Every element of a scoreboard's list of events, valid or not, with its first quote.
WITH listed AS (
    SELECT payload_id, feed, fetched_at, unnest(elements) AS event,
           (generate_subscripts(elements, 1) - 1)::INTEGER AS pos
    FROM (SELECT *, json_extract(document, '$.events[*]') AS elements
          FROM json_bodies WHERE feed = 'nfl_scoreboard')
), parts AS (
    SELECT * EXCLUDE (event),
           json_exists(event, '$.id') IS TRUE AS has_id,
           event ->> '$.date' AS start_text,
           [{side: json_extract_string(rival, '$.homeAway'),
             name: json_extract_string(rival, '$.team.name')}
            FOR rival IN json_extract(event, '$.competitions[0].competitors[*]')] AS teams,
           json_exists(event, '$.competitions[0].odds[0]') AS is_quoted,
           json_extract(event, '$.competitions[0].odds[0]') AS quote
    FROM listed
), fields AS (
    SELECT * EXCLUDE (teams, quote),
           CASE WHEN regexp_full_match(
               start_text, '\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)')
               THEN try_cast(
                   regexp_replace(start_text, '(T\d\d:\d\d)([Z+-])', '\1:00\2') AS TIMESTAMPTZ)
           END AS start_ts,
           [team.name FOR team IN teams IF team.side = 'home'][1] AS home_team,
           [team.name FOR team IN teams IF team.side = 'away'][1] AS away_team,
           CASE WHEN is_quoted THEN coalesce(quote ->> '$.provider.name', 'ESPN') END AS provider,
           quote ->> '$.details' AS spread_details,
           quote ->> '$.overUnder' AS total_text,
           quote ->> '$.moneylineHome' AS home_price_text,
           quote ->> '$.moneylineAway' AS away_price_text,
           CASE WHEN is_quoted THEN date_trunc('second', fetched_at) END AS updated_at
    FROM parts
), trimmed AS (
    SELECT *, start_ts AT TIME ZONE 'America/Denver' AS local_start,
           [replace(regexp_replace(line, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '−', '-')
            FOR line IN [total_text, home_price_text, away_price_text]] AS lines,
           regexp_extract_all(home_team, '[^\s\v\x85\pZ]+')[-1] AS home_nickname,
           regexp_extract_all(away_team, '[^\s\v\x85\pZ]+')[-1] AS away_nickname
    FROM fields
)
SELECT *,
       away_nickname || '@' || home_nickname || ' ' || strftime(local_start, '%-I:%M%p') AS game_id,
       has_id AND game_id IS NOT NULL AS is_valid,
       strftime(local_start, '%Y-%m-%d') AS game_date,
       CASE WHEN regexp_full_match(lines[1], '[+-]?(\d+\.?\d*|\.\d+)')
           THEN try_cast(lines[1] AS DOUBLE) END AS over_under,
       CASE WHEN regexp_full_match(lines[2], '[+-]?\d+')
           THEN try_cast(lines[2] AS INTEGER) END AS moneyline_home,
       CASE WHEN regexp_full_match(lines[3], '[+-]?\d+')
           THEN try_cast(lines[3] AS INTEGER) END AS moneyline_away
FROM trimmed
