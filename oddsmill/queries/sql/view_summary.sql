-- with: filter_by_date, filter_by_team, filter_by_player
WITH shown AS (
    SELECT * FROM filter_by_date SEMI JOIN filter_by_team USING (sport, game_id)
), views AS (
    SELECT sport,
           unnest(['All Games', 'Today', 'Tomorrow', 'This Week', 'Specific Date']) AS date_option
    FROM (VALUES ('NFL'), ('MLB')) AS sports (sport)
)
SELECT sport, date_option, count(game_id) AS total_games, max(last_updated) AS last_updated,
       CASE WHEN sport = 'MLB' THEN (SELECT count(*) FROM filter_by_player) END AS players
FROM views LEFT JOIN shown USING (sport, date_option)
GROUP BY sport, date_option
