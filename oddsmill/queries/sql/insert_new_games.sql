SELECT game_id, start_time, game_date, home_team, away_team, id AS update_id
FROM (FROM games UNION ALL BY NAME FROM game_updates)
WHERE sport = 'NFL'
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at NULLS FIRST, id) = 1
