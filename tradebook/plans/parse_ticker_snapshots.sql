SELECT response_id, fetched_at, pair, last_price, change_24h_pct, coin, quote FROM ticker
