-- with: filter_schedule_window
SELECT official_date, game_id, start_time, home_team, away_team, away_pitcher, home_pitcher, status,
       count(*) OVER (PARTITION BY official_date, game_id) AS listings
FROM filter_schedule_window
QUALIFY row_number() OVER (
    PARTITION BY official_date, game_id ORDER BY fetched_at DESC, payload_id DESC, pos DESC) = 1
