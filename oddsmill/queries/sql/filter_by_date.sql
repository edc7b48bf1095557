-- with: board_rows
SELECT date_option, sport, game_id, game_day, last_updated
FROM board_rows
JOIN (VALUES ('All Games', NULL, NULL),
             ('Today', DATE '2025-10-26', DATE '2025-10-26'),
             ('Tomorrow', DATE '2025-10-27', DATE '2025-10-27'),
             ('This Week', DATE '2025-10-26', DATE '2025-11-02'),
             ('Specific Date', DATE '2025-10-16', DATE '2025-10-16')
     ) AS options (date_option, first_day, last_day)
    ON first_day IS NULL OR game_day BETWEEN first_day AND last_day
