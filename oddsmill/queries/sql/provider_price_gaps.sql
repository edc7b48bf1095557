-- with: home_prices
WITH rivals AS (
    SELECT sport, game_id, provider AS other_provider, updated_at, epoch(updated_at) AS quoted_at,
           arg_max(cents, id) AS other_cents
    FROM home_prices
    GROUP BY ALL
), asked AS (
    SELECT *
    FROM home_prices
    JOIN (SELECT DISTINCT sport, game_id, other_provider FROM rivals) USING (sport, game_id)
    WHERE provider <> other_provider
)
SELECT sport, provider, other_provider, count(*) AS comparisons,
       avg(cents - other_cents) AS mean_gap, avg(abs(cents - other_cents)) AS mean_abs_gap,
       max(abs(cents - other_cents)) AS max_abs_gap
FROM asked ASOF JOIN rivals USING (sport, game_id, other_provider, updated_at)
WHERE epoch(asked.updated_at) - quoted_at <= 3600
GROUP BY ALL
