WITH periods AS (
    SELECT *, to_timestamp(900 * (floor(epoch(updated_at) / 900) - unnest([0, 1, 2, 3])))
                  AS period_start
    FROM odds
    WHERE provider IS NOT NULL
)
SELECT period_start, sport, provider, count(*) AS snapshots,
       count(*) FILTER (spread_details IS NULL
                        AND coalesce(over_under, moneyline_home, moneyline_away) IS NULL)
           AS empty_snapshots,
       max(updated_at) AS last_updated
FROM periods
GROUP BY ALL
