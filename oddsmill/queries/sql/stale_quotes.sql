-- with: implied_probabilities
WITH priced AS (
    SELECT odds.*, fair_home, max(odds.updated_at) OVER game AS newest
    FROM odds JOIN implied_probabilities USING (id)
    WINDOW game AS (PARTITION BY odds.sport, odds.game_id)
), last_runs AS (
    SELECT *
    FROM priced
    WINDOW later AS (PARTITION BY sport, game_id, provider ORDER BY updated_at DESC, id DESC)
    QUALIFY min((moneyline_home, moneyline_away)) OVER later
          = max((moneyline_home, moneyline_away)) OVER later
), standing AS (
    SELECT sport, game_id, provider, min(updated_at) AS unchanged_since,
           floor(epoch(max(newest)) - epoch(unchanged_since))::BIGINT AS age_seconds,
           min(fair_home) AS fair_home
    FROM last_runs
    GROUP BY sport, game_id, provider
), rivals AS (
    SELECT standing.*, rival.provider AS rival_name,
           coalesce(last(rival.fair_home ORDER BY updated_at, id)
                        FILTER (updated_at <= unchanged_since),
                    first(rival.fair_home ORDER BY updated_at, id)) AS earlier,
           last(rival.fair_home ORDER BY updated_at, id) AS latest
    FROM standing JOIN priced AS rival USING (sport, game_id)
    WHERE age_seconds > 21600 AND rival.provider <> standing.provider
    GROUP BY ALL
)
SELECT sport, game_id, provider, unchanged_since, age_seconds, fair_home,
       avg(earlier) AS earlier_market_fair_home, avg(latest) AS market_fair_home
FROM rivals
GROUP BY ALL
HAVING market_fair_home >= greatest(fair_home, earlier_market_fair_home) + 0.03
    OR market_fair_home <= least(fair_home, earlier_market_fair_home) - 0.03
