SELECT game_id, start_time, game_date, home_team, away_team, away_pitcher, home_pitcher,
       id AS update_id
FROM (FROM games UNION ALL BY NAME FROM game_updates)
WHERE sport = 'MLB'
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC NULLS LAST, id DESC) = 1
