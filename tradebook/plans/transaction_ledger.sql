SELECT account_id, seq, is_synthetic, position, ts, coin, side, pair, quote, buy_qty, buy_price, buy_amount,
  sell_qty, sell_price, sell_amount, cum_buy_qty, cum_buy_amount, avg_buy_price, n_buys, cum_sell_qty,
  cum_sell_amount, avg_sell_price, n_sells, held_qty, realized_pnl
FROM ledger
