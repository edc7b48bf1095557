-- with: scoreboard_records
SELECT payload_id, pos, game_id, start_text AS start_time, game_date, home_team, away_team,
       provider, spread_details, over_under, moneyline_home, moneyline_away, updated_at,
       CASE WHEN row_number() OVER oldest_first > 1 THEN 'ignored'
            WHEN game_id IN (SELECT game_id FROM games WHERE sport = 'NFL') THEN 'ignored'
            ELSE 'inserted' END AS outcome
FROM scoreboard_records
WHERE is_valid
WINDOW oldest_first AS (PARTITION BY game_id ORDER BY fetched_at, payload_id, pos)
