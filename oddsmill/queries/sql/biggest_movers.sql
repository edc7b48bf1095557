-- with: home_prices
WITH moves AS (
    SELECT sport, game_id, provider, quote_day,
           last(cents ORDER BY updated_at, id) - first(cents ORDER BY updated_at, id) AS move_cents
    FROM home_prices
    GROUP BY sport, game_id, provider, quote_day
    HAVING move_cents <> 0
    QUALIFY row_number() OVER (
        PARTITION BY sport, game_id, quote_day ORDER BY abs(move_cents) DESC, provider) = 1
)
SELECT sport, quote_day,
       (row_number() OVER (
           PARTITION BY sport, quote_day ORDER BY abs(move_cents) DESC, game_id))::INTEGER AS place,
       game_id, home_team, away_team, provider, move_cents
FROM moves JOIN games USING (sport, game_id)
QUALIFY place <= 10
