-- with: schedule_games
SELECT payload_id, pos, game_id, start_time, game_date, home_team, away_team, away_pitcher,
       home_pitcher, status,
       CASE WHEN row_number() OVER newest_first > 1 THEN 'superseded'
            WHEN game_id IN (SELECT game_id FROM games WHERE sport = 'MLB') THEN 'replaced'
            ELSE 'inserted' END AS outcome
FROM schedule_games
WINDOW newest_first AS (PARTITION BY game_id ORDER BY fetched_at DESC, payload_id DESC, pos DESC)
