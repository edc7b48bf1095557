-- with: type_quotes
SELECT DISTINCT id, sport, game_id, provider, spread_details, typed.over_under,
       typed.moneyline_home, typed.moneyline_away, date_trunc('second', fetched_at) AS updated_at
FROM raw_quotes JOIN type_quotes AS typed USING (id) ANTI JOIN odds USING (id)
