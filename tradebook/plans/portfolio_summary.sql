SELECT account_id, coin, rank, unrealized_pnl, unrealized_pct, realized_pnl, last_price, change_24h_pct,
  avg_buy_price, avg_sell_price, held_qty, n_buys, n_sells, first_ts, last_ts, market_value, cost_basis
FROM summary
