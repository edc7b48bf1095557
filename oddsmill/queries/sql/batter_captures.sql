SELECT * FROM player_stats
UNION
SELECT * FROM stat_updates ANTI JOIN player_stats USING (id)
