-- with: dated_odds
WITH days AS (
    SELECT sport, game_id,
           unnest(generate_series(min(quote_day), max(quote_day), INTERVAL 1 DAY))::DATE
               AS board_day
    FROM dated_odds SEMI JOIN games USING (sport, game_id)
    GROUP BY sport, game_id
), shown AS (
    SELECT sport, game_id, board_day, max((updated_at, id))[2] AS id,
           count(*) FILTER (quote_day = board_day) AS snapshots
    FROM days JOIN dated_odds USING (sport, game_id)
    WHERE quote_day <= board_day
    GROUP BY sport, game_id, board_day
)
SELECT sport, game_id, board_day, id, provider, spread_details, over_under, moneyline_home,
       moneyline_away, updated_at, snapshots
FROM shown JOIN odds USING (sport, game_id, id)
