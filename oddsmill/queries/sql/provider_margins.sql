-- with: implied_probabilities
WITH per_game AS (
    SELECT sport, provider, date_trunc('week', updated_at AT TIME ZONE 'UTC')::DATE AS week_start,
           game_id, count(*) AS quotes, avg(overround) AS average
    FROM implied_probabilities
    WHERE provider IS NOT NULL
    GROUP BY ALL
)
SELECT sport, provider, week_start, sum(quotes)::BIGINT AS snapshots, count(*) AS games,
       avg(average) AS mean_overround, min(average) AS min_overround, max(average) AS max_overround
FROM per_game
GROUP BY ALL
