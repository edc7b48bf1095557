SELECT sport, game_id,
       (row_number() OVER (PARTITION BY sport, game_id ORDER BY updated_at DESC, id DESC))::INTEGER
           AS recency,
       id, provider, spread_details, over_under, moneyline_home, moneyline_away, updated_at
FROM odds
QUALIFY recency <= 2
