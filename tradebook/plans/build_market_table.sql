SELECT pair, coin, quote, last_price, change_24h_pct, derived FROM market
