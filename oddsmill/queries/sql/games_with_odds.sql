SELECT *
FROM odds JOIN games USING (sport, game_id)
