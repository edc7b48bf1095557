SELECT *
FROM odds
WHERE sport = 'MLB'
