-- with: parse_game_dates, implied_probabilities
WITH ends AS (
    SELECT sport, game_id, provider, first(fair_home ORDER BY updated_at, id) AS opening,
           last(fair_home ORDER BY updated_at, id) AS closing
    FROM odds
    NATURAL LEFT JOIN implied_probabilities
    JOIN parse_game_dates USING (sport, game_id)
    WHERE provider IS NOT NULL AND updated_at <= start_ts
    GROUP BY ALL
), compared AS (
    SELECT own.*, avg(rival.closing) AS rivals_close
    FROM ends AS own JOIN ends AS rival USING (sport, game_id)
    WHERE rival.provider <> own.provider AND own.opening + own.closing + rival.closing IS NOT NULL
    GROUP BY ALL
)
SELECT sport, provider, count(*) AS games, avg(abs(opening - rivals_close)) AS opening_error,
       avg(opening - rivals_close) AS opening_home_bias,
       avg(abs(closing - rivals_close)) AS closing_error
FROM compared
GROUP BY ALL
