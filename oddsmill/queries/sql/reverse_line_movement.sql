-- with: price_moves
SELECT move.id, sport, game_id, home_team, away_team, provider, updated_at, toward, move_cents,
       last(home_bet_share ORDER BY fetched_at, reading.id) AS home_bet_share
FROM price_moves AS move JOIN bet_shares AS reading USING (sport, game_id)
     LEFT JOIN games USING (sport, game_id)
WHERE fetched_at <= updated_at AND reading.home_bet_share BETWEEN 0 AND 1
GROUP BY ALL
HAVING sign(last(home_bet_share ORDER BY fetched_at, reading.id) - 0.5) = if(toward = 'away', 1, -1)
