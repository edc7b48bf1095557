SELECT * REPLACE (strftime(last_updated AT TIME ZONE 'UTC', '%Y-%m-%d') AS last_updated)
FROM player_stats
ORDER BY player_stats.last_updated DESC, id DESC
