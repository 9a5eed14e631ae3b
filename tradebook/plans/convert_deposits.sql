SELECT deposit_id, account_id, ts, eur_amount, usdt_amount FROM deposits
