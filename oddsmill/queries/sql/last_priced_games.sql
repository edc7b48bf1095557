-- with: implied_probabilities, named_games
SELECT sport, home_nickname, away_nickname, implied_home, implied_away, fair_home, over_under
FROM implied_probabilities
JOIN odds USING (sport, game_id, id, updated_at)
JOIN named_games USING (sport, game_id)
QUALIFY row_number() OVER (PARTITION BY sport, game_id ORDER BY updated_at DESC, id DESC) = 1
