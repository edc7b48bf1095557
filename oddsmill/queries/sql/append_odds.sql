-- with: stream_append_odds
SELECT * FROM odds
UNION ALL
SELECT * FROM stream_append_odds
