SELECT *
FROM player_stats
WHERE regexp_matches(player_name, 'él|(ock|wyn)$', 'i')
