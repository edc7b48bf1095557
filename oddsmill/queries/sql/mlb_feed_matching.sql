-- with: dated_labels
WITH listed AS (
    SELECT DISTINCT game_day, feed, game_id,
           regexp_extract_all(away_team, '[^\s\v\x85\pZ]+')[-1] AS away_nickname,
           regexp_extract_all(home_team, '[^\s\v\x85\pZ]+')[-1] AS home_nickname
    FROM game_updates JOIN dated_labels USING (game_date)
    WHERE feed IN ('mlb_schedule', 'mlb_sportsbook')
)
SELECT game_day, away_nickname, home_nickname,
       coalesce(list(game_id ORDER BY game_id) FILTER (feed = 'mlb_schedule'), []) AS schedule_keys,
       coalesce(list(game_id ORDER BY game_id) FILTER (feed = 'mlb_sportsbook'), [])
           AS sportsbook_keys,
       CASE WHEN list_has_any(schedule_keys, sportsbook_keys) THEN 'matched'
            WHEN sportsbook_keys = [] THEN 'schedule_only'
            WHEN schedule_keys = [] THEN 'sportsbook_only'
            ELSE 'key_mismatch' END AS status
FROM listed
WHERE game_day IS NOT NULL AND away_nickname IS NOT NULL AND home_nickname IS NOT NULL
GROUP BY game_day, away_nickname, home_nickname
