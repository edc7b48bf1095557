-- with: price_moves
WITH delays AS (
    SELECT sport, own.provider AS leader, later.provider AS follower, own.id,
           min(epoch(later.updated_at) - epoch(own.updated_at)) AS delay
    FROM price_moves AS own JOIN price_moves AS later USING (sport, game_id, toward)
    WHERE later.provider <> own.provider AND later.updated_at > own.updated_at
      AND epoch(later.updated_at) - epoch(own.updated_at) <= 21600
    GROUP BY ALL
), made AS (
    SELECT sport, provider AS leader, count(*) AS leader_moves FROM price_moves GROUP BY ALL
)
SELECT sport, leader, follower, leader_moves, count(*) AS followed, avg(delay) AS mean_delay_seconds
FROM delays JOIN made USING (sport, leader)
GROUP BY ALL
