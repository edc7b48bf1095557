-- with: final_scores, named_games, settle_closing_lines
WITH lines AS (
    SELECT sport, game_id, game_day, median(away_handicap) AS handicap, median(close_total) AS total
    FROM settle_closing_lines
    GROUP BY ALL
), matches AS (
    FROM final_scores JOIN named_games USING (sport, game_id)
         LEFT JOIN lines USING (sport, game_id, game_day)
), appearances (sport, nickname, own, other, handicap, total) AS (
    SELECT sport, home_nickname, home_score::BIGINT, away_score, -handicap, total FROM matches
    UNION ALL
    SELECT sport, away_nickname, away_score::BIGINT, home_score, handicap, total FROM matches
)
SELECT sport, nickname,
       count(*) FILTER (own > other) AS wins,
       count(*) FILTER (own < other) AS losses,
       count(*) FILTER (own = other) AS ties,
       sum(own)::BIGINT AS scored, sum(other)::BIGINT AS conceded,
       count(*) FILTER (handicap > other - own) AS spread_wins,
       count(*) FILTER (handicap < other - own) AS spread_losses,
       count(*) FILTER (handicap = other - own) AS spread_pushes,
       count(*) FILTER (own + other > total) AS overs,
       count(*) FILTER (own + other < total) AS unders,
       count(*) FILTER (own + other = total) AS total_pushes
FROM appearances
WHERE nickname <> ''
GROUP BY ALL
