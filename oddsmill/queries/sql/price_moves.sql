-- with: home_prices
SELECT *, cents - lag(cents) OVER history AS move_cents,
       if(move_cents < 0, 'home', 'away') AS toward
FROM home_prices
WINDOW history AS (PARTITION BY sport, game_id, provider ORDER BY updated_at, id)
QUALIFY move_cents <> 0
