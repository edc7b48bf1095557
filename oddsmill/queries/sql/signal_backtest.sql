-- with: steam_moves, reverse_line_movement, started_finals
WITH signals AS (
    SELECT id, toward, 'steam' AS signal_name FROM steam_moves
    UNION ALL
    SELECT id, toward, 'reverse' FROM reverse_line_movement
), bets AS (
    SELECT DISTINCT ON (sport, game_id, signal_name) *,
           if(toward = 'home', moneyline_home, moneyline_away)::BIGINT AS price
    FROM signals JOIN odds USING (id) JOIN started_finals USING (sport, game_id)
    WHERE updated_at <= start_ts AND abs(price) >= 100
    ORDER BY updated_at, id
), days AS (
    SELECT sport, signal_name, game_day, count(*) AS bets,
           count(*) FILTER (winner = toward) AS wins,
           sum(CASE winner WHEN toward THEN if(price > 0, 100 * price, 1000000 // -price)
                           WHEN 'tie' THEN 0 ELSE -10000 END)::BIGINT AS profit
    FROM bets
    GROUP BY ALL
), running AS (
    SELECT *, (sum(profit) OVER (PARTITION BY sport, signal_name ORDER BY game_day))::BIGINT
                  AS running_profit
    FROM days
)
SELECT *, greatest(max(running_profit) OVER (PARTITION BY sport, signal_name ORDER BY game_day), 0)
              - running_profit AS drawdown
FROM running
