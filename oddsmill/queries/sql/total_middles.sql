-- with: aged_quotes
WITH plausible AS (
    SELECT *, quantile_disc(over_under, 0.5) OVER (PARTITION BY sport, game_id) AS usual
    FROM aged_quotes
    WHERE age_seconds <= 21600 AND over_under > 0
    QUALIFY greatest(over_under, usual) < 2 * least(over_under, usual)
), widest AS (
    SELECT sport, game_id,
           first(provider ORDER BY over_under, provider) AS over_provider,
           min(over_under) AS over_total,
           last(provider ORDER BY over_under, provider) AS under_provider,
           max(over_under) AS under_total,
           under_total - over_total AS width
    FROM plausible
    GROUP BY sport, game_id
)
SELECT widest.*, count(*) AS winning_scores
FROM widest, generate_series(over_total::BIGINT - 1, under_total::BIGINT + 1) AS scores(score)
WHERE score > over_total AND score < under_total
GROUP BY ALL
