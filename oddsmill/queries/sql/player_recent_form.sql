-- with: batter_captures, upsert_player_stats
SELECT player_name, season, earlier.last_updated AS from_time, later.last_updated AS to_time,
       later.at_bats::BIGINT - earlier.at_bats AS at_bats,
       later.hits::BIGINT - earlier.hits AS hits,
       later.home_runs::BIGINT - earlier.home_runs AS home_runs,
       CASE WHEN later.at_bats > earlier.at_bats
           THEN (later.hits::BIGINT - earlier.hits) / (later.at_bats::BIGINT - earlier.at_bats)
       END AS batting_avg
FROM upsert_player_stats AS later JOIN batter_captures AS earlier USING (player_name, season)
WHERE earlier.last_updated <= later.last_updated - INTERVAL 168 HOUR
QUALIFY row_number() OVER (
    PARTITION BY player_name, season ORDER BY earlier.last_updated DESC, earlier.id DESC) = 1
