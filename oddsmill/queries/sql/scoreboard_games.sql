-- with: scoreboard_records
SELECT payload_id, pos, fetched_at, game_id, start_text AS start_time, game_date, home_team,
       away_team, start_ts
FROM scoreboard_records
WHERE is_valid
