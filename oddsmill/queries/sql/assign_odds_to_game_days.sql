-- with: dated_labels
WITH known AS (
    SELECT DISTINCT sport, game_id, game_day
    FROM (FROM games UNION BY NAME FROM game_updates) JOIN dated_labels USING (game_date)
), quotes AS (
    SELECT id, sport, game_id, (updated_at AT TIME ZONE 'America/Denver')::DATE AS quote_day
    FROM odds
)
SELECT id, sport, game_id, quote_day, min(game_day) FILTER (game_day >= quote_day) AS game_day
FROM quotes LEFT JOIN known USING (sport, game_id)
GROUP BY id, sport, game_id, quote_day
