SELECT seq, account_id, ts, pair, side, qty, price, filled, total, 'Filled' AS status, coin, quote FROM manual
