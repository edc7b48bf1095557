-- with: home_prices
SELECT sport, game_id, provider, quote_day,
       first(moneyline_home ORDER BY updated_at, id) AS open_price,
       max(moneyline_home) AS high_price, min(moneyline_home) AS low_price,
       last(moneyline_home ORDER BY updated_at, id) AS close_price, count(*) AS snapshots
FROM home_prices
GROUP BY ALL
