SELECT quote.id, quote.game_id, provider, quote.fetched_at, listing.id AS update_id, away_pitcher,
       home_pitcher
FROM raw_quotes AS quote
LEFT JOIN game_updates AS listing
    ON listing.sport = quote.sport AND listing.game_id = quote.game_id
   AND listing.fetched_at BETWEEN quote.fetched_at - INTERVAL 24 HOUR AND quote.fetched_at
WHERE quote.sport = 'MLB'
QUALIFY row_number() OVER (
    PARTITION BY quote.id ORDER BY listing.fetched_at DESC, listing.id DESC) = 1
