-- with: batter_captures
SELECT *
FROM batter_captures
QUALIFY season IS NULL
     OR row_number() OVER (PARTITION BY player_name, season ORDER BY last_updated DESC, id DESC) = 1
