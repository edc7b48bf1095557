-- with: price_moves
SELECT own.id, sport, game_id, own.provider, own.updated_at, toward,
       count(DISTINCT recent.provider)::INTEGER AS providers
FROM price_moves AS own JOIN price_moves AS recent USING (sport, game_id, toward)
WHERE epoch(own.updated_at) - epoch(recent.updated_at) BETWEEN 0 AND 600
GROUP BY ALL
HAVING providers >= 3
