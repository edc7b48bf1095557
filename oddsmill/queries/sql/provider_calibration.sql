-- with: settle_closing_lines
WITH judged AS (
    SELECT *, floor(10 * fair_home + 1e-9)::INTEGER AS tenth, (winner = 'home')::DOUBLE AS won
    FROM settle_closing_lines
    WHERE fair_home IS NOT NULL AND winner <> 'tie'
)
SELECT sport, provider, coalesce(tenth, -1) AS band, count(*) AS games,
       avg(fair_home) AS mean_fair_home, avg(won) AS home_win_rate,
       avg((fair_home - won) ** 2) AS brier,
       avg(-ln(if(winner = 'home', fair_home, 1 - fair_home))) AS log_loss
FROM judged
GROUP BY sport, provider, ROLLUP (tenth)
