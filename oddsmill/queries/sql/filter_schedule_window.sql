-- with: schedule_games
SELECT * FROM schedule_games WHERE official_date - DATE '2025-10-30' BETWEEN 0 AND 7
