SELECT sport, game_id, count(*) AS snapshots, min(updated_at) AS first_updated,
       max(updated_at) AS last_updated
FROM odds
GROUP BY sport, game_id
HAVING snapshots >= 2
