-- with: schedule_records
SELECT payload_id, pos, fetched_at, game_id, start_time, game_date, home_team, away_team,
       away_pitcher, home_pitcher, official_date, start_ts, status
FROM schedule_records
WHERE is_valid
