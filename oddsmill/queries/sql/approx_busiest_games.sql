SELECT sport,
       (row_number() OVER (PARTITION BY sport ORDER BY count(*) DESC, game_id))::INTEGER AS place,
       game_id, count(*) AS estimated_snapshots
FROM odds
GROUP BY sport, game_id
QUALIFY place <= 20
