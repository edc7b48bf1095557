WITH quoted AS (
    SELECT sport, game_id, count(*) AS quotes, count(DISTINCT provider) AS quoting,
           max(updated_at) AS last_updated
    FROM odds
    GROUP BY ALL
)
SELECT sport, game_id,
       CASE WHEN quotes IS NULL THEN 'no_odds'
            WHEN games.game_id IS NULL THEN 'no_game'
            ELSE 'covered' END AS status,
       coalesce(quotes, 0) AS snapshots, coalesce(quoting, 0) AS providers, last_updated,
       floor(epoch(max(last_updated) OVER ()) - epoch(last_updated))::BIGINT AS age_seconds
FROM games FULL JOIN quoted USING (sport, game_id)
