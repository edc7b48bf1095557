-- with: upsert_player_stats
SELECT * FROM upsert_player_stats
