SELECT response_id, fetched_at, symbol, price FROM spot
