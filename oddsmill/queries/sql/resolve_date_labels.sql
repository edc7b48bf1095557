WITH captured AS (
    SELECT *, (fetched_at AT TIME ZONE 'America/Denver')::DATE AS today FROM game_updates
)
SELECT DISTINCT id, sport, game_id, fetched_at,
       CASE game_date WHEN 'TODAY' THEN upper(strftime(today, '%a %b %d'))
                      WHEN 'TOMORROW' THEN upper(strftime(today + 1, '%a %b %d'))
                      ELSE game_date END AS game_date,
       captured.game_date AS as_shown
FROM captured
