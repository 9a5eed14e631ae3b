SELECT account_id, seq, leg_rank, is_synthetic, ts, coin, quote, pair, side, qty, usd_price, usd_amount FROM legs
