SELECT *
FROM player_stats
WHERE season IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY player_name, season ORDER BY last_updated DESC, id DESC) = 1
