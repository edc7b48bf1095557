-- with: dated_labels
WITH records AS (
    SELECT DISTINCT id, sport, game_id, fetched_at,
           coalesce(try(make_date(year(fetched_at AT TIME ZONE 'UTC'), label_month, label_day)),
                    iso_day) AS game_day
    FROM game_updates LEFT JOIN dated_labels USING (game_date)
)
SELECT sport, game_id || ' ' || coalesce(game_day::VARCHAR, 'TBD') AS dated_key, game_id, game_day,
       count(*) AS records, max(fetched_at) AS last_fetched,
       count(game_day) OVER (PARTITION BY sport, game_id) AS days_sharing_key
FROM records
GROUP BY sport, game_id, game_day
