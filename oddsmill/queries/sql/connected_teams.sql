-- with: named_games
WITH RECURSIVE links AS (
    SELECT sport, home_nickname AS nickname, away_nickname AS other FROM named_games
    UNION
    SELECT sport, away_nickname, home_nickname FROM named_games
), reached AS (
    SELECT sport, nickname, nickname AS other FROM links WHERE nickname <> ''
    UNION
    SELECT reached.sport, reached.nickname, links.other
    FROM reached JOIN links ON links.sport = reached.sport AND links.nickname = reached.other
    WHERE links.other <> ''
)
SELECT sport, nickname, min(other) AS pool, count(*) AS pool_size
FROM reached
GROUP BY ALL
