-- with: parse_game_dates, named_games, final_scores, implied_probabilities
WITH starts AS (
    SELECT sport, game_id, (start_ts AT TIME ZONE 'America/Denver')::DATE AS game_day,
           start_ts - INTERVAL 3600 SECONDS AS cutoff, home_nickname, away_nickname
    FROM parse_game_dates JOIN named_games USING (sport, game_id)
    WHERE start_ts IS NOT NULL
), quotes AS (
    SELECT DISTINCT ON (sport, game_id, provider, hours) sport, game_id, id, over_under, hours
    FROM starts JOIN odds USING (sport, game_id), (VALUES (0), (24)) AS earlier (hours)
    WHERE provider IS NOT NULL AND updated_at <= cutoff - to_hours(hours)
    ORDER BY updated_at DESC, id DESC
), markets AS (
    SELECT sport, game_id, count(*) FILTER (hours = 0) AS providers,
           median(over_under) FILTER (hours = 0) AS median_total,
           median(fair_home) FILTER (hours = 0) AS median_fair_home,
           median(fair_home) FILTER (hours = 24) AS earlier_fair_home
    FROM quotes LEFT JOIN implied_probabilities USING (sport, game_id, id)
    GROUP BY ALL
), crowds AS (
    SELECT DISTINCT ON (sport, game_id) sport, game_id, home_bet_share
    FROM starts JOIN bet_shares USING (sport, game_id)
    WHERE fetched_at <= cutoff AND home_bet_share BETWEEN 0 AND 1
    ORDER BY fetched_at DESC, id DESC
), appearances AS (
    SELECT sport, game_id, game_day, fetched_at, id,
           home_score >= 0 AND away_score >= 0 AS is_scored,
           unnest([home_nickname, away_nickname]) AS nickname, unnest([1, -1]) AS side,
           home_score::BIGINT - away_score AS home_lead
    FROM results JOIN named_games USING (sport, game_id)
), known AS (
    SELECT DISTINCT ON (sport, own.game_id, own.side, past.game_id, past.game_day, past.side)
           sport, own.game_id, own.side, is_scored, past.side * home_lead AS margin
    FROM (SELECT *, unnest([home_nickname, away_nickname]) AS nickname, unnest([1, -1]) AS side
          FROM starts) AS own
         JOIN appearances AS past USING (sport, nickname)
    WHERE nickname <> '' AND fetched_at <= cutoff AND own.game_day - past.game_day BETWEEN 1 AND 28
    ORDER BY fetched_at DESC, id DESC
), form AS (
    SELECT sport, game_id,
           count(*) FILTER (side = 1) AS home_played, avg(margin) FILTER (side = 1) AS home_margin,
           count(*) FILTER (side = -1) AS away_played, avg(margin) FILTER (side = -1) AS away_margin
    FROM known
    WHERE is_scored
    GROUP BY ALL
)
SELECT sport, game_id, game_day, cutoff, coalesce(providers, 0)::INTEGER AS providers,
       median_total, median_fair_home, earlier_fair_home, home_bet_share,
       coalesce(home_played, 0) AS home_played, home_margin,
       coalesce(away_played, 0) AS away_played, away_margin, home_score, away_score
FROM starts
     LEFT JOIN markets USING (sport, game_id)
     LEFT JOIN crowds USING (sport, game_id)
     LEFT JOIN form USING (sport, game_id)
     LEFT JOIN final_scores USING (sport, game_id, game_day)
