-- with: pitcher_changes, home_prices
WITH around AS (
    SELECT pitcher_changes.id AS change_id, side, provider, game_id, changed_at,
           last(price ORDER BY updated_at, price.id) FILTER (updated_at < changed_at) AS earlier,
           first(price ORDER BY updated_at, price.id) FILTER (updated_at >= changed_at) AS later
    FROM pitcher_changes JOIN home_prices AS price USING (game_id)
    WHERE sport = 'MLB' AND abs(epoch_us(updated_at) - epoch_us(changed_at)) <= 86400e6
    GROUP BY ALL
)
SELECT * EXCLUDE (earlier, later),
       earlier.moneyline_home AS home_before, later.moneyline_home AS home_after,
       earlier.over_under AS total_before, later.over_under AS total_after,
       later.cents - earlier.cents AS move_cents
FROM around
WHERE move_cents IS NOT NULL
