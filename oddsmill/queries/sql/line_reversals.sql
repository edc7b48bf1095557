-- with: price_moves
SELECT id, sport, game_id, provider, updated_at, move_cents,
       lag(move_cents) OVER history AS previous_move_cents,
       lag(updated_at) OVER history AS previous_move_at
FROM price_moves
WINDOW history AS (PARTITION BY sport, game_id, provider ORDER BY updated_at, id)
QUALIFY sign(move_cents) <> sign(previous_move_cents)
