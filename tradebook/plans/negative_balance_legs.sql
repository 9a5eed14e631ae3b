SELECT account_id, seq, is_synthetic, ts, coin, held_qty, cum_sell_qty,
  CASE WHEN side = 'SELL' AND cum_buy_qty IS NULL THEN 'sell_before_buy' ELSE 'negative' END AS kind
FROM ledger WHERE (side = 'SELL' AND cum_buy_qty IS NULL) OR held_qty < 0
