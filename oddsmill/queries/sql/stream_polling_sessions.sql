WITH paused AS (
    SELECT *, epoch(updated_at) - epoch(lag(updated_at) OVER history) AS pause
    FROM odds
    WINDOW history AS (PARTITION BY sport, game_id ORDER BY updated_at)
), numbered AS (
    SELECT *, sum(if(pause > 1800, 1, 0)) OVER history AS stretch
    FROM paused
    WINDOW history AS (PARTITION BY sport, game_id ORDER BY updated_at)
)
SELECT sport, game_id, min(updated_at) AS session_start, max(updated_at) AS session_end,
       count(*) AS snapshots, count(DISTINCT provider)::INTEGER AS providers
FROM numbered
GROUP BY sport, game_id, stretch
