SELECT seq, account_id, source_file, exported_at, ts, pair, side, qty, price, filled, total, status, coin, quote
FROM current_orders
