-- with: games_with_history
SELECT sport, game_id, home_team, away_team, snapshots
FROM games_with_history JOIN games USING (sport, game_id)
