SELECT feed, lag(fetched_at) OVER (PARTITION BY feed ORDER BY fetched_at) AS gap_start,
       fetched_at AS gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
FROM payloads
WHERE body <> ''
QUALIFY epoch_us(gap_end) - epoch_us(gap_start) > 3600e6
