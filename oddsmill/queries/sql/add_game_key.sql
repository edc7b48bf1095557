WITH timed AS (
    SELECT *,
           CASE WHEN regexp_full_match(start_time, '\d{4}-\d\d-\d\dT[\d:.]{5,}(Z|[+-][\d:]+)')
               THEN try_cast(
                   regexp_replace(start_time, '(T\d\d:\d\d)([Z+-])', '\1:00\2') AS TIMESTAMPTZ)
           END AT TIME ZONE 'America/Denver' AS local_start,
           if(sport = 'NFL', '([^\s\v\x85\pZ]+)[\s\v\x85\pZ]*$', '(?s)(.*)') AS name_part,
           if(sport = 'NFL', upper(replace(start_time, ' ', '')), start_time) AS shown_time
    FROM game_updates
)
SELECT DISTINCT id, sport,
       regexp_extract(away_team, name_part, 1) || '@' || regexp_extract(home_team, name_part, 1)
           || ' ' || coalesce(strftime(local_start, '%-I:%M%p'), shown_time) AS game_id,
       timed.game_id AS given_key
FROM timed
