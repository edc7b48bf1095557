SELECT *,
       coalesce(regexp_extract_all(home_team, '[^\s\v\x85\pZ]+')[-1], '') AS home_nickname,
       coalesce(regexp_extract_all(away_team, '[^\s\v\x85\pZ]+')[-1], '') AS away_nickname
FROM games
